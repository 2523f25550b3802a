"""Exact set-overlap join with prefix filtering, to find pairs of members that share many groups.

Groups are ranked by size. If two members share k groups, the lowest-ranked of those is not among
the k - 1 highest of either member (Chaudhuri, Ganti and Kaushik, ICDE 2006). Members are therefore
joined only on their smaller groups, and those with fewer than k groups are skipped. Each row
includes the member's higher-ranked groups, so candidates are verified inline and only true matches
are emitted. Hubs, the few members with too many rows for an array, are matched by counting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from batledger.functions.columns import all_not_null
from batledger.operators.tiling import tiled_join
from batledger.sources.scratch import materialize, snapshot

LONGEST_LIST = 256


def find_shared_groups(
    memberships: DataFrame, member: str, group_key: list[str], k: int
) -> DataFrame:
    """Return one row per shared group for each pair `first` < `second` sharing `k` or more groups.

    Duplicate memberships count once, and memberships containing a null are ignored.
    """
    valid_df = memberships.filter(all_not_null([member, *group_key]))
    # Sizes and counts only affect performance, so deduplication can wait until grouping by member.
    rows = materialize(valid_df.select(col(member).alias("member"), *group_key))
    groups = materialize(
        rows.groupBy(*group_key)
        .agg(count("*").alias("size"))
        .orderBy("size", *group_key)
        .withColumn("rank", monotonically_increasing_id())
    )
    counts = rows.groupBy("member").count()
    hubs = snapshot(counts.filter(col("count") > LONGEST_LIST), found=count("*"))

    def add_rank(df: DataFrame) -> DataFrame:
        return df.join(groups, group_key).select("member", "rank", "size")

    group_lists = materialize(
        _collect_group_lists(add_rank(rows.join(hubs.rows, "member", "left_anti")), k)
    )
    matches = _match_by_intersection(group_lists, k)
    if hubs.measured["found"]:
        hub_df = materialize(
            add_rank(rows.join(hubs.rows, "member", "left_semi").distinct())
        )
        matches = matches.unionByName(_match_by_count(hub_df, group_lists, k))
    return matches.join(groups, "rank").select(
        least("a", "b").alias("first"), greatest("a", "b").alias("second"), *group_key
    )


def _collect_group_lists(memberships: DataFrame, k: int) -> DataFrame:
    # Input is clustered by group, so partial aggregation would only enlarge the shuffle.
    return (
        memberships.repartition("member")
        .groupBy("member")
        .agg(sort_array(collect_set(struct("rank", "size"))).alias("groups"))
        .filter(size("groups") >= k)
    )


def _match_by_intersection(group_lists: DataFrame, k: int) -> DataFrame:
    prefix = F.slice("groups", 1, size("groups") - k + 1)
    higher_ranks = F.slice("ranks", col("pos") + 2, size("ranks"))
    prefixes = group_lists.select(
        "member",
        col("groups.rank").alias("ranks"),
        posexplode(prefix).alias("pos", "group"),
    ).select("member", higher_ranks, "group.rank", "group.size")
    left, right = (
        prefixes.toDF(side, f"{side}_higher", "rank", "size") for side in "ab"
    )
    common, current = col("common"), array("rank")
    # A pair always joins on all shared groups except the k - 1 highest; its last match emits those.
    shared_ranks = when(size(common) == k - 1, concat(current, common)).otherwise(
        current
    )
    return (
        tiled_join(left, right, ["rank"], "size", same_rows=True)
        .filter(col("a") < col("b"))
        # A generator blocks predicate pushdown, so the intersection is evaluated only once.
        .withColumn("common", explode(array(array_intersect("a_higher", "b_higher"))))
        .filter(size(common) >= k - 1)
        .select("a", "b", explode(shared_ranks).alias("rank"))
    )


def _match_by_count(hub_df: DataFrame, group_lists: DataFrame, k: int) -> DataFrame:
    non_hub_df = group_lists.select(
        "member", inline("groups"), lit(False).alias("is_hub")
    )
    all_df = non_hub_df.unionByName(hub_df.withColumn("is_hub", lit(True)))
    left = hub_df.withColumnRenamed("member", "a")
    right = all_df.withColumnRenamed("member", "b")
    candidates = materialize(
        tiled_join(left, right, ["rank"], "size")
        .filter(~col("is_hub") | (col("a") < col("b")))
        .select("a", "b", "rank")
    )
    matched_pairs = candidates.groupBy("a", "b").count().filter(col("count") >= k)
    return candidates.join(materialize(matched_pairs), ["a", "b"], "left_semi")
