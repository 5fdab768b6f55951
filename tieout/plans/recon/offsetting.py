"""Find sets of missing rows and sets of surplus rows whose balances offset to the cent.

An offsetting group represents money that was regrouped, not lost. Matching ignores accounts.

An exhaustive subset-sum search takes exponential time and yields false positives: among a few dozen
amounts, some subset matches any total by chance. A set must therefore be related by more than its
sum, under one of the ``GROUPING_STRATEGIES``, or belong to a group of at most four rows. The same
rules apply to ledgers of any size, and ``chance`` estimates the false-positive probability for a
ledger of that size.
"""

from collections.abc import Callable
from functools import reduce
from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expm1,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tieout.functions.values import TOTAL_TYPE
from tieout.operators.four_sums import find_four_sums
from tieout.operators.joins import lookup_join
from tieout.operators.ranking import add_consecutive_run_id, add_row_numbers
from tieout.operators.sides import LEFT, RIGHT, is_from_side
from tieout.operators.two_sums import find_two_sums
from tieout.plans.recon.accounts import (
    LEDGER_KEY,
    get_unmatched_rows,
    read_source_and_target,
    union_sides_with_id,
)
from tieout.sources.scratch import materialize

# Strategies for grouping rows of one side and ledger into sets, from strongest evidence to weakest.
GROUPING_STRATEGIES = (
    "single",  # one row
    "equal_shares",  # amounts within a cent of the next, as produced by rounding an even split
    "booked_together",  # consecutive ids
    "same_operations",  # the same number of operations
    "remainder",  # all remaining rows in the ledger
    "booked_nearby",  # any subset of a window of ``NEIGHBOURS`` unmatched rows ordered by id
    "any_two",  # any two rows in the ledger that offset one or two rows on the other side
    "any_three",  # any three rows in the ledger that offset one row on the other side
)
NEIGHBOURS = 6

_SIDE_KEY = (*LEDGER_KEY, "side")
_SET_KEY = (*_SIDE_KEY, "bond", "tag")
_GROUP_KEY = (*LEDGER_KEY, "total", "place")


def find_offsetting_groups(missing: DataFrame, surplus: DataFrame) -> DataFrame:
    """Return one row per member of each disjoint group; ``group_id`` is its smallest record id.

    Each pass accepts the groups in which no row has a smaller candidate group. The remaining rows
    are regrouped until no two sets offset. Arbitrary sets of two or three rows are tried last, so
    that a coincidental match can't take a row from a set with stronger evidence.

    ``chance`` approximates the probability that some set built with the member's strategy
    (``bond``) matches the total by accident, assuming set sums are uniformly distributed up to that
    total. Sets of nearby rows count only if they are no larger than the member's own, since a
    larger set would have ranked below it.
    """
    rows = union_sides_with_id(missing, surplus, *LEDGER_KEY, "saldo", "cantidad")
    rows = rows.withColumn("cents", (col("saldo") * 100).cast("decimal(31,0)"))
    unmatched = materialize(
        _filter_two_sided_ledgers(rows.dropna(subset=LEDGER_KEY).filter("saldo != 0"))
    )
    row_counts = unmatched.groupBy(*_SIDE_KEY).count()
    accepted = []
    for build_memberships in (
        _heuristic_memberships,
        _pair_memberships,
        _four_row_memberships,
    ):
        matched = _run_matching_passes(unmatched, build_memberships)
        accepted.append(matched)
        unmatched = materialize(
            _filter_two_sided_ledgers(unmatched.join(matched, ["side", "id"], "anti"))
        )

    strategy = lit(list(GROUPING_STRATEGIES))[col("bond")]
    n_rows = col("count").cast("double")
    set_size = when(is_from_side(LEFT), col("n_missing")).otherwise(col("n_surplus"))
    n_sets = when(strategy == "any_two", n_rows**2 / 2).when(
        strategy == "any_three", n_rows**3 / 6
    )
    n_sets = n_sets.when(
        strategy == "booked_nearby", _count_nearby_sets(n_rows, set_size)
    ).otherwise(n_rows)
    expected_matches = n_sets / (F.abs(col("total").cast("double")) * 100 + 1)
    return lookup_join(reduce(DataFrame.union, accepted), row_counts, _SIDE_KEY).select(
        "group_id",
        *LEDGER_KEY,
        when(is_from_side(LEFT), col("id")).alias("record_id"),
        when(is_from_side(RIGHT), col("id")).alias("row_id"),
        "saldo",
        strategy.alias("bond"),
        "n_missing",
        "n_surplus",
        "total",
        (-expm1(-expected_matches)).alias("chance"),
    )


def _run_matching_passes(
    rows: DataFrame, build_memberships: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repeatedly match the sets from ``build_memberships`` and return all accepted group members.

    A ledger with no matches in a pass is dropped, since the next pass would see the same rows.
    """
    accepted = []
    while True:
        accepted.append(
            materialize(
                _select_mutual_best_groups(_propose_groups(rows, build_memberships))
            )
        )
        if accepted[-1].isEmpty():
            return reduce(DataFrame.union, accepted)
        active_ledger_rows = lookup_join(
            rows, accepted[-1].select(*LEDGER_KEY).distinct(), LEDGER_KEY, "semi"
        )
        remaining = active_ledger_rows.join(accepted[-1], ["side", "id"], "anti")
        rows = materialize(_filter_two_sided_ledgers(remaining))


def _count_nearby_sets(n_rows: Column, max_size: Column) -> Column:
    """Count the possible sets of two to ``max_size`` nearby rows among ``n_rows`` rows."""
    return sum(
        when(max_size >= n_inner + 2, comb(span - 2, n_inner)).otherwise(0)
        * greatest(n_rows - span + 1, lit(0))
        for span in range(2, NEIGHBOURS + 1)
        for n_inner in range(span - 1)
    )


def _filter_two_sided_ledgers(rows: DataFrame) -> DataFrame:
    ledgers = rows.groupBy(*LEDGER_KEY).agg(
        (F.min("side") != F.max("side")).alias("two_sided")
    )
    return lookup_join(rows, ledgers.filter("two_sided"), LEDGER_KEY, "semi")


def _to_set_members(rows: DataFrame, strategy: Column, set_tag: Column) -> DataFrame:
    """Project rows to the membership schema; ``set_tag`` identifies a set within its strategy."""
    return rows.select(
        *_SIDE_KEY,
        "id",
        "saldo",
        strategy.alias("bond"),
        set_tag.cast("string").alias("tag"),
    )


def _heuristic_memberships(rows: DataFrame) -> DataFrame:
    """Emit each row once per heuristic set it belongs to, pruning nearby sets that can't offset."""
    amount_runs = add_consecutive_run_id(
        rows.select(*_SIDE_KEY, "cents").distinct(), _SIDE_KEY, "cents", "share"
    )
    numbered = materialize(add_row_numbers(rows, _SIDE_KEY, ["id"], "turn"))
    tags = (col("id"), col("share"), col("id") - col("turn"), col("cantidad"), lit(0))
    exploded_tags = posexplode(array(*(tag.cast("string") for tag in tags))).alias(
        "bond", "tag"
    )
    members = (
        lookup_join(numbered, amount_runs, [*_SIDE_KEY, "cents"])
        .select("*", exploded_tags)
        .dropna(subset="tag")
    )
    members = materialize(_to_set_members(members, col("bond"), col("tag")))

    # Nearly all nearby sets have no matching total on the other side. Prune them by fingerprint
    # before exploding each row into its roughly one hundred sets.
    fingerprint = xxhash64(*LEDGER_KEY, col("total").cast(TOTAL_TYPE)).alias(
        "fingerprint"
    )
    nearby_sets = _enumerate_nearby_sets(numbered).select("*", fingerprint)
    totals = (
        members.groupBy(*_SET_KEY)
        .agg(F.sum("saldo").alias("total"))
        .select("side", fingerprint)
    )
    by_fingerprint = totals.union(nearby_sets.select("side", "fingerprint")).groupBy(
        "fingerprint"
    )
    two_sided = by_fingerprint.agg(
        (F.min("side") != F.max("side")).alias("two_sided")
    ).filter("two_sided")
    nearby_sets = lookup_join(
        nearby_sets,
        materialize(two_sided.select("fingerprint")),
        ["fingerprint"],
        "semi",
    )
    nearby_members = nearby_sets.select("*", inline("neighbours")).filter(
        "getbit(pattern, seat) = 1"
    )
    tag = concat_ws(" ", "first_turn", "pattern")
    return members.union(
        _to_set_members(
            nearby_members, lit(GROUPING_STRATEGIES.index("booked_nearby")), tag
        )
    )


def _enumerate_nearby_sets(numbered: DataFrame) -> DataFrame:
    """Return each nearby set's window start (``first_turn``), row bitmask (``pattern``) and total."""
    window_rows = numbered.withColumn("seat", explode(lit(list(range(NEIGHBOURS)))))
    window_rows = window_rows.withColumn(
        "first_turn", col("turn") - col("seat")
    ).filter("first_turn > 0")
    neighbours = sort_array(collect_list(struct("seat", "id", "saldo"))).alias(
        "neighbours"
    )
    windows = (
        window_rows.groupBy(*_SIDE_KEY, "first_turn")
        .agg(neighbours)
        .filter("size(neighbours) > 1")
    )
    bitmasks = expr("sequence(3, shiftleft(1, size(neighbours)) - 1, 2)")
    total = sum(
        expr(
            f"if(getbit(pattern, {position}) = 1, get(neighbours, {position}).saldo, 0)"
        )
        for position in range(NEIGHBOURS)
    )
    return (
        materialize(windows)
        .withColumn("pattern", explode(bitmasks))
        .withColumn("total", total)
    )


def _pair_memberships(rows: DataFrame) -> DataFrame:
    """Emit each row as a singleton and in at most one pair that sums to an opposite-side amount.

    Each amount is assigned to one total per pass and its rows are allocated by row number, so a
    row belongs to at most two sets.
    """
    amount_key = (*_SIDE_KEY, "cents")
    opposite = rows.withColumn("side", LEFT + RIGHT - col("side"))
    two_sums = materialize(find_two_sums(opposite, rows, _SIDE_KEY))
    addends = two_sums.withColumn("cents", explode(array("smaller", "larger")))
    assignments = addends.groupBy(*amount_key).agg(F.min("total").alias("total"))
    numbered = add_row_numbers(
        lookup_join(rows, assignments, amount_key, "inner"), amount_key, ["id"], "turn"
    )
    rows_per_set = when(col("total") == 2 * col("cents"), 2).otherwise(1)
    tag = concat_ws(" ", "total", ceil(col("turn") / rows_per_set))
    pairs = _to_set_members(numbered, lit(GROUPING_STRATEGIES.index("any_two")), tag)
    return pairs.union(
        _to_set_members(rows, lit(GROUPING_STRATEGIES.index("single")), col("id"))
    )


def _four_row_memberships(rows: DataFrame) -> DataFrame:
    """Emit each row as a singleton and in at most one set of a two-to-two or three-to-one match.

    Each amount is assigned to one set per pass.
    """
    amount_key = (*_SIDE_KEY, "cents")
    assignments = materialize(find_four_sums(rows, LEDGER_KEY))
    numbered = add_row_numbers(
        lookup_join(rows, assignments, amount_key, "inner"), amount_key, ["id"], "turn"
    )
    set_number = ceil(col("turn") / _count_occurrences_in_set())
    tag = concat_ws(" ", col("amounts").cast("string"), set_number)
    strategy = when(size("amounts") == 2, GROUPING_STRATEGIES.index("any_two"))
    members = _to_set_members(
        numbered, strategy.otherwise(GROUPING_STRATEGIES.index("any_three")), tag
    )
    return members.union(
        _to_set_members(rows, lit(GROUPING_STRATEGIES.index("single")), col("id"))
    )


def _count_occurrences_in_set() -> Column:
    return size(F.filter("amounts", lambda cents: cents == col("cents")))


def _propose_groups(
    rows: DataFrame, build_memberships: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pair sets by total, smallest sets first, and return their members. Groups may overlap."""
    members = materialize(build_memberships(rows))
    sets = members.groupBy(*_SET_KEY).agg(
        F.sum("saldo").alias("total"),
        count("*").alias("size"),
        F.min("id").alias("first"),
        bit_xor(xxhash64("id")).alias("content"),
    )
    identity_cols = ["size", "first", "content"]
    strongest_strategy = F.min(struct("bond", "tag")).alias("by")
    deduplicated = sets.groupBy(*_SIDE_KEY, "total", *identity_cols).agg(
        strongest_strategy
    )
    deduplicated = materialize(deduplicated.select("*", "by.*"))
    ranked = add_row_numbers(
        deduplicated, [*_SIDE_KEY, "total"], identity_cols, "place"
    )

    def get_side_value(side: int, col_name: str) -> Column:
        return F.max(when(is_from_side(side), col(col_name)))

    groups = ranked.groupBy(*_GROUP_KEY).agg(
        get_side_value(LEFT, "first").alias("group_id"),
        get_side_value(LEFT, "size").alias("n_missing"),
        get_side_value(RIGHT, "size").alias("n_surplus"),
        array(get_side_value(LEFT, "by"), get_side_value(RIGHT, "by")).alias("sets"),
    )
    group_sides = groups.dropna().select("*", posexplode("sets").alias("side", "by"))
    paired_sets = group_sides.select("*", "by.*").drop("sets", "by")
    return materialize(lookup_join(members, paired_sets, _SET_KEY, "inner"))


def _select_mutual_best_groups(proposals: DataFrame) -> DataFrame:
    """Return the members of groups that are the top-ranked candidate for all of their rows."""
    group_size = col("n_missing") + col("n_surplus")
    best_group = F.min(struct(group_size.alias("size"), "group_id", "total", "place"))
    best_per_row = proposals.groupBy(*_SIDE_KEY, "id").agg(best_group.alias("choice"))
    group_counts = (
        best_per_row.select(*LEDGER_KEY, "choice.*")
        .groupBy(*_GROUP_KEY, "size")
        .count()
    )
    return lookup_join(
        proposals, group_counts.filter(col("count") == col("size")), _GROUP_KEY, "semi"
    )


def recon_offsetting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of missing and surplus rows that offset each other but can't be matched by key."""
    return find_offsetting_groups(
        *get_unmatched_rows(*read_source_and_target(spark, data_dir))
    )
