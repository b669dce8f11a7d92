"""Free-text notes sorted into kinds by their wording, and what each kind does to pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthpanel.functions.ids import strip_blanks
from monthpanel.functions.periods import month_index
from monthpanel.operators.analytics import NET, exact_percentiles
from monthpanel.specs import MONTH

PERSON = "id_servidor_portal"
CHANGES = ("change_in_month", "change_after")


def kinds_of(text: str | Column) -> Column:
    """The distinct kinds of a text's sentences, in the order in which they first appear.

    A sentence ends after a ``.``, ``!`` or ``?`` that white space or the end
    follows. Its kind is its wording in lower case, with each number as ``#``
    and single blanks between words: ``Parcela 3 de 12.`` is of the kind
    ``parcela # de #.``. A null text gives null.
    """
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]+", "#"), "[ \t\r\n]+", " ")
    sentences = F.transform(F.split(plain, "(?<=[.!?]) "), lambda s: F.btrim(s, F.lit(" ")))
    return F.array_distinct(F.filter(sentences, lambda s: s != ""))


def note_kinds(notes: DataFrame) -> DataFrame:
    """Per kind of sentence: how many note lines have it, for how many persons, and in which months."""
    rows = notes.select(F.explode(kinds_of("observacao")).alias("kind"), PERSON, MONTH)
    return rows.groupBy("kind").agg(
        F.count("*").alias("notes"),
        F.countDistinct(PERSON).alias("persons"),
        F.min(MONTH).alias("first_posicao"),
        F.max(MONTH).alias("last_posicao"),
    )


def note_pay_effect(notes: DataFrame, panel: DataFrame) -> DataFrame:
    """Per kind of note, the median change of net pay in its month and in the month after.

    Both are measured against the month before the note. ``panel`` is the
    person-month table by portal number. Only months count whose neighbours have
    pay too. The kind null stands for months without any note, for comparison.
    """
    in_order = Window.partitionBy(PERSON).orderBy("m")
    months = panel.where(F.col(PERSON).isNotNull()).select(PERSON, MONTH, month_index(MONTH).alias("m"), F.col(NET).alias("net"))
    beside = lambda step: F.sum("net").over(in_order.rangeBetween(step, step))
    usable = months.select(PERSON, MONTH, "net", beside(-1).alias("before"), beside(1).alias("after"))
    usable = usable.where("net is not null and after is not null and before > 0")
    changes = usable.select(PERSON, MONTH, (F.col("net") / F.col("before") - 1).alias("change_in_month"), (F.col("after") / F.col("before") - 1).alias("change_after"))
    found = notes.select(strip_blanks(F.col(PERSON)).alias(PERSON), MONTH, F.explode_outer(kinds_of("observacao")).alias("kind"))
    found = found.where(F.col(PERSON).isNotNull()).distinct()
    # notes without a sentence give no kind, but their months are not months without notes
    cases = changes.join(found.withColumn("noted", F.lit(True)), [PERSON, MONTH], "left").where("kind is not null or noted is null")
    # both changes are ranked in one pass, so that the cases are worked out and moved once
    change = F.explode(F.array(*[F.struct(F.lit(c).alias("change"), F.col(c).alias("value")) for c in CHANGES]))
    values = cases.select("kind", PERSON, MONTH, change.alias("v")).select("kind", PERSON, MONTH, "v.*")
    medians = exact_percentiles(values, ["kind", "change"], "value", {"median": 0.5})
    of_change = [F.max(F.when(F.col("change") == c, F.col("median"))).alias(c) for c in CHANGES]
    return medians.groupBy("kind").agg(F.max("persons").alias("cases"), *of_change)


# --- expected results as SQL (DuckDB) ---------------------------------------------------

NOTE_KINDS_SQL = r"""
WITH lines AS (SELECT row_number() OVER () AS line, * FROM note_lines WHERE observacao IS NOT NULL),
marked AS (
  SELECT *, regexp_replace(observacao || ' ', '([.!?])[ \t\r\n]', '\1' || chr(1), 'g') AS t FROM lines),
s AS (
  SELECT line, id_servidor_portal, posicao,
         trim(regexp_replace(regexp_replace(lower(unnest(string_split(t, chr(1)))), '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g')) AS kind
  FROM marked)
SELECT kind, count(DISTINCT line) AS notes, count(DISTINCT id_servidor_portal) AS persons,
       min(posicao) AS first_posicao, max(posicao) AS last_posicao
FROM s WHERE kind <> '' GROUP BY kind"""
