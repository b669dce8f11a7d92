"""Identity clusters: which portal persons and join keys belong together.

Portal numbers and join keys form a bipartite graph with an edge for every
line that carries both. Every key links its persons to the least of them, and
the components of these links are the clusters. Both sides of each join are
stored first, so a key or a cluster of very many persons is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthpanel.operators.components import connected_components
from monthpanel.operators.standardize import cpf_key
from monthpanel.session import stored
from monthpanel.specs import DomainSpec

PERSON = "id_servidor_portal"


def identity_edges(frames: dict[DomainSpec, DataFrame]) -> DataFrame:
    """Distinct (person, key) pairs carried by any line of the domains."""
    edges = None
    for spec, df in frames.items():
        e = df.select(F.col(PERSON).alias("p"), cpf_key(spec, df).alias("k"))
        edges = e if edges is None else edges.unionByName(e)
    return edges.where(F.col("p").isNotNull() & F.col("k").isNotNull()).distinct()


def identity_clusters(frames: dict[DomainSpec, DataFrame]) -> DataFrame:
    """Each portal person with its cluster and the cluster's size."""
    persons = None
    for df in frames.values():
        p = df.select(F.col(PERSON).alias("p"))
        persons = p if persons is None else persons.unionByName(p)
    persons = persons.where(F.col("p").isNotNull()).distinct()
    edges = stored(identity_edges(frames))
    leaders = stored(edges.groupBy("k").agg(F.min("p").alias("leader")))
    links = edges.join(leaders, "k").select(F.col("p").alias("a"), F.col("leader").alias("b"))
    found = connected_components(links)
    labels = stored(
        persons.join(found, persons["p"] == found["node"], "left").select("p", F.coalesce("root", "p").alias("label"))
    )
    of_keys = leaders.join(labels, leaders["leader"] == labels["p"]).select("label", F.lit(0).alias("person"))
    sizes = stored(
        labels.select("label", F.lit(1).alias("person"))
        .union(of_keys)
        .groupBy("label")
        .agg(F.count_if(F.col("person") == 1).alias("cluster_persons"), F.count_if(F.col("person") == 0).alias("cluster_keys"))
    )
    return labels.join(sizes, "label").select(
        F.col("p").alias(PERSON), F.col("label").alias("cluster_id"), "cluster_persons", "cluster_keys"
    )
