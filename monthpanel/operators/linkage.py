"""Finding the registry person behind payroll lines whose ID is masked, missing or unknown that month.

Evidence is the person's name and the digits of the ID that are still to be
seen: a masked ID shows its six middle digits. Where a line shows none, they
are taken from other months, if all that carry the name agree. Candidates are
never paired one by one: registry persons are first reduced to those that a
name, or a name with digits, tells apart from all others of their month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthpanel.functions.ids import ID_WIDTH, strip_blanks
from monthpanel.operators.standardize import cpf_key
from monthpanel.specs import KEY, MONTH, PAYROLL, REGISTRY

#: The name that stands for a withheld identity.
WITHHELD = "SIGILOSO"
NO_ID = "0" * ID_WIDTH


def name_key(name: str | Column) -> Column:
    """A name in upper case with single blanks; null if it is blank or withheld."""
    name = F.col(name) if isinstance(name, str) else name
    plain = F.btrim(F.regexp_replace(F.upper(name), r"\s+", " "))
    return F.when((plain != "") & (plain != WITHHELD), plain)


def middle_digits(id_text: str | Column) -> Column:
    """The six middle digits of an ID, which a mask leaves visible; null if they are not known."""
    text = F.col(id_text) if isinstance(id_text, str) else id_text
    digits = F.regexp_replace(text, "[^0-9]", "")
    whole = F.lpad(digits, ID_WIDTH, "0")
    seen = F.when(text.contains("*"), F.when(F.length(digits) == 6, digits)).when(digits != "", F.substring(whole, 4, 6))
    return F.when(seen != "000000", seen)


def _only(person: Column) -> list[Column]:
    """The person of a group if it has only one."""
    return [F.when(F.min(person) == F.max(person), F.min(person)).alias("person")]


def registry_links(payroll: DataFrame, registry: DataFrame) -> DataFrame:
    """Per unmatched (month, ID text, name) of payroll, the registry number of the same person, or null.

    Unmatched are lines whose ID gives no key, only zeros, or a key that no
    registry line of the month has. Lines without a name, or with a withheld
    one, are left out. A registry person is linked only if the name, together
    with all digits known, fits nobody else in that month.
    """
    registered = registry.select(cpf_key(REGISTRY, registry).alias(KEY), MONTH).where(F.col(KEY).isNotNull() & (F.col(KEY) != NO_ID)).distinct()
    lines = payroll.select(MONTH, "cpf", "nome", cpf_key(PAYROLL, payroll).alias(KEY), name_key("nome").alias("name")).where(F.col("name").isNotNull())
    entries = lines.distinct().join(registered, [KEY, MONTH], "left_anti")

    # a person's ID and name may be missing in one month and known in another
    number, digits = strip_blanks(F.col("id_servidor_portal")), middle_digits(REGISTRY.id_text(registry))
    persons = registry.select(MONTH, number.alias("person"), digits.alias("digits"), name_key("nome").alias("name"), (F.btrim("nome") == WITHHELD).alias("withheld"))
    persons = persons.where(F.col("person").isNotNull() & ~F.coalesce("withheld", F.lit(False))).drop("withheld")
    known = persons.groupBy("person").agg(F.max("digits").alias("any_digits"), F.max("name").alias("any_name"))
    persons = persons.groupBy(MONTH, "person").agg(F.max("digits").alias("digits"), F.max("name").alias("name")).join(known, "person")
    persons = persons.select(MONTH, "person", F.coalesce("digits", "any_digits").alias("digits"), F.coalesce("name", "any_name").alias("name"))
    by_digits = persons.groupBy(MONTH, "name", "digits").agg(*_only(F.col("person")))
    by_name = persons.groupBy(MONTH, "name").agg(*_only(F.col("person")), F.max("digits").alias("only_digits"))

    seen = lines.select("name", middle_digits("cpf").alias("digits")).where("digits is not null").groupBy("name")
    usual = seen.agg(F.when(F.min("digits") == F.max("digits"), F.min("digits")).alias("usual_digits"))
    entries = entries.join(usual, "name", "left").withColumn("digits", F.coalesce(middle_digits("cpf"), "usual_digits"))
    found = entries.join(by_digits.withColumnRenamed("person", "same_digits"), [MONTH, "name", "digits"], "left")
    found = found.join(by_name.withColumnRenamed("person", "same_name"), [MONTH, "name"], "left")
    # a name alone is enough only where no digits speak against it
    fits = F.when(F.col("digits").isNull() | F.col("only_digits").isNull(), F.col("same_name"))
    return found.select(MONTH, "cpf", "nome", F.coalesce("same_digits", fits).alias("registry_person"))
