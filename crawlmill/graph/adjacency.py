"""Edge partitioning for iterative message passing, and common joins on edge tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlmill.functions.numbers import explode_buckets, hash_bucket
from crawlmill.relational import hint_hash_join, skew_aware_join
from crawlmill.workspace import checkpoint, estimate_num_partitions

# With a few numeric columns per node, this limits a broadcast to tens of megabytes.
MAX_BROADCAST_NODES = 1_000_000

# Broadcasts are collected on the driver, so jobs that resend their full state on every
# iteration only broadcast it when it is under a megabyte.
MAX_REBROADCAST_NODES = 20_000


class Adjacency:
    """Materialized, distinct ``(src, dst, ...)`` edges, cached so iterations move only node state.

    ``n_nodes`` is an upper bound on the row count of any state and selects the join strategy:

    * Up to ``max_broadcast``, state is broadcast and edges are partitioned by ``dst``, so messages
      are aggregated locally. In-degree cannot exceed that bound, which limits skew.
    * Above it, state is shuffled and edges are partitioned by ``src``. Edges of a *hub* (a source
      that would fill over half a partition) are salted into shards, and its state is replicated
      to each shard.

    Losing an executor only loses cached copies. Use as a context manager to unpersist on exit.
    """

    def __init__(
        self,
        edges: DataFrame,
        n_nodes: int,
        edges_per_task: int = 50_000,
        max_broadcast: int = MAX_BROADCAST_NODES,
    ):
        spark, n_edges = edges.sparkSession, edges.count()
        broadcast_enabled = (
            spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
        )
        self._broadcasts = broadcast_enabled and n_nodes <= max_broadcast
        self._n_partitions = estimate_num_partitions(spark, n_edges, edges_per_task)
        if self._broadcasts:
            self._edges = edges.repartition(self._n_partitions, "dst")
        else:
            # Each task builds a hash table from its state partition, and that table cannot spill.
            self._n_partitions = max(
                self._n_partitions, -(-n_nodes // MAX_BROADCAST_NODES)
            )
            shard_size = max(n_edges / self._n_partitions, edges_per_task) / 2
            shard_counts = edges.groupBy("src").agg(
                F.ceil(F.count("*") / shard_size).alias("shards")
            )
            self._hubs = checkpoint(shard_counts.filter(F.col("shards") > 1))
            self._edges = self._place(edges, hash_bucket("dst", F.col("shards")))

    def __enter__(self) -> "Adjacency":
        self._edges.persist()
        return self

    def __exit__(self, *_) -> None:
        self._edges.unpersist()

    def send(self, state: DataFrame) -> DataFrame:
        """Join each row of ``state`` to the outgoing edges of its ``node``."""
        src_state = state.withColumnRenamed("node", "src")
        if self._broadcasts:
            return self._edges.join(F.broadcast(src_state), "src")
        sharded_state = self._place(src_state, explode_buckets(F.col("shards")))
        return self._edges.join(hint_hash_join(sharded_state), ["src", "shard"])

    def lookup(self, state: DataFrame) -> DataFrame:
        """Apply the join hint used by `send` to a DataFrame with at most one row per node."""
        return F.broadcast(state) if self._broadcasts else hint_hash_join(state)

    def _place(self, df: DataFrame, shard: Column) -> DataFrame:
        # There are fewer than two hubs per partition, which bounds this broadcast.
        sharded = df.join(F.broadcast(self._hubs), "src", "left").fillna({"shards": 1})
        return sharded.select(*df.columns, shard.alias("shard")).repartition(
            self._n_partitions, "src", "shard"
        )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(node, degree)`` for every node with an outgoing edge."""
    return edges.groupBy("src").count().toDF("node", "degree")


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def in_and_out_degrees(edges: DataFrame) -> DataFrame:
    """Compute ``(node, n_in, n_out)`` for every node with an edge, in one pass over the edges."""
    endpoints = edges.select(
        F.posexplode(F.array("dst", "src")).alias("outgoing", "node")
    )
    return endpoints.groupBy("node").agg(
        F.sum(1 - F.col("outgoing")).alias("n_in"), F.sum("outgoing").alias("n_out")
    )


def induced_subgraph_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep edges with both endpoints in the single-column DataFrame ``nodes``."""
    for endpoint in ("src", "dst"):
        edges = skew_aware_join(edges, nodes.toDF(endpoint), endpoint, "left_semi")
    return edges


def with_endpoint_values(
    edges: DataFrame, values: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``src_value`` and ``dst_value`` from a two-column table with one row per node."""
    for endpoint in ("src", "dst"):
        edges = skew_aware_join(
            edges, values.toDF(endpoint, f"{endpoint}_value"), endpoint, how
        )
    return edges


def relabel_by_min_node(labels: DataFrame) -> DataFrame:
    """Map ``(node, label)`` to ``(node, group_id, group_size)``, using the minimum node as id."""
    labels = labels.toDF("node", "label")
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_aware_join(labels, groups, "label").drop("label")
