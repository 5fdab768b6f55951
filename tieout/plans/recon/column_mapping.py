"""Infer mappings from extract fields to target columns by comparing value distributions."""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    least,
    lit,
    lower,
    posexplode,
    trim,
    when,
    xxhash64,
)

from tieout.functions.aggregates import sum_if
from tieout.functions.csv_fields import split_raw_fields, unquote_field
from tieout.functions.values import date_text, text_amount
from tieout.operators.joins import lookup_join
from tieout.plans.recon.rules import (
    CUT_DATE_NAMES,
    THROUGH_2024,
    Period,
    Rule,
    validate_rule_queries,
    read_rules,
)
from tieout.sizing import spread
from tieout.sources.extract_records import (
    FOLDER_KEY,
    get_file_headers,
    explode_record_fields,
)
from tieout.sources.scratch import materialize
from tieout.sources.tables import Tables, create_small_df

# Minimum overlap between two columns' value distributions for them to be matched by value.
MIN_OVERLAP = 0.2

# Identifies an extract column or, when the origin is null, a column of a rule's target.
_COLUMN_KEY = (*FOLDER_KEY, "position")


def propose_mappings(tables: Mapping[str, DataFrame], period: Period) -> DataFrame:
    """Return one row per proposed pair, unmatched field or unmatched column, by rule and origin.

    ``overlap`` is the fraction of values the two columns share, including duplicates, and ``role``
    is cut_date, key or measure. ``lines_up`` indicates whether the rule already uses the proposed
    mapping; it is also false when the column count is correct but the order is not.

    Values are compared in Spark. Only one score per field-column pair is collected for matching.
    """
    records = tables["extract_records"]
    rules = read_rules(tables["recon_rules"])
    validations = validate_rule_queries(rules, tables, period).items()
    target_dfs = {
        rule_id: result
        for rule_id, result in validations
        if isinstance(result, DataFrame)
    }

    headers = materialize(get_file_headers(records))
    target_cells = [
        _unpivot_target(rule_id, target_df) for rule_id, target_df in target_dfs.items()
    ]
    all_cells = reduce(
        DataFrame.union, target_cells, explode_record_fields(spread(records), headers)
    )
    value_counts = materialize(_count_values(all_cells))
    profiles = materialize(_profile_columns(value_counts))
    overlaps = _compute_overlaps(value_counts, profiles).collect()
    profile_rows = lookup_join(
        profiles, _get_header_names(headers), _COLUMN_KEY
    ).collect()

    proposals = []
    for origin, rule_id in sorted(
        {row[:2] for row in profile_rows if row.origen is not None}
    ):
        if rule_id in target_dfs:
            rule_profiles = [row for row in profile_rows if row.id_parametro == rule_id]
            proposal = _propose_rule_mapping(
                rules[rule_id],
                target_dfs[rule_id].columns,
                fields={
                    row.position: row for row in rule_profiles if row.origen == origin
                },
                targets={
                    row.position: row for row in rule_profiles if row.origen is None
                },
                overlaps=(row for row in overlaps if row[:2] == (origin, rule_id)),
            )
            proposals += [(rule_id, origin, *row) for row in proposal]
    return create_small_df(
        records.sparkSession,
        proposals,
        "id_parametro bigint, origen string, field_no int, field_name string, column_no int,"
        " column_name string, role string, overlap double, lines_up boolean",
    )


def _unpivot_target(rule_id: int, target_df: DataFrame) -> DataFrame:
    positional_df = target_df.toDF(*(f"c{i}" for i in range(len(target_df.columns))))
    string_values = array(*(col(name).cast("string") for name in positional_df.columns))
    return positional_df.select(lit(None), lit(rule_id), posexplode(string_values))


def _get_header_names(headers: DataFrame) -> DataFrame:
    fields = posexplode(split_raw_fields(col("header")))
    names = headers.select(*FOLDER_KEY, fields.alias("position", "name"))
    return names.groupBy(*_COLUMN_KEY).agg(
        F.min(unquote_field(col("name"))).alias("name")
    )


def _count_values(cells: DataFrame) -> DataFrame:
    """Count normalized values per column; '007' equals '7.00' and 'Sur' equals 'SUR'."""
    text = col("text")
    raw_counts = cells.groupBy(*_COLUMN_KEY, "text").count()
    typed = raw_counts.withColumns(
        {"day": date_text(text), "number": text_amount(text)}
    )
    parsed_values = (col(name).cast("string") for name in ("day", "number"))
    normalized = coalesce(*parsed_values, lower(trim(text)))
    value_hash = when(normalized != "", xxhash64(normalized)).alias("value")
    return typed.groupBy(*_COLUMN_KEY, value_hash, "day", "number").agg(
        F.sum("count").alias("n")
    )


def _profile_columns(value_counts: DataFrame) -> DataFrame:
    """Compute each column's value count, majority data type and suggested role.

    Amounts have cents and counts span orders of magnitude, while numeric codes do neither.
    """

    def count_values_where(condition: Column) -> Column:
        return sum_if(condition, "n")

    magnitude = F.abs("number")
    n_values = count_values_where(col("value").isNotNull())
    is_quantity = (count_values_where(magnitude != floor(magnitude)) > 0) | (
        F.max(magnitude) > 10 * (F.min(magnitude) + 1)
    )
    is_date, is_numeric = (
        count_values_where(col(name).isNotNull()) * 2 > n_values
        for name in ("day", "number")
    )
    role = (
        when(is_date, "cut_date")
        .when(is_numeric & is_quantity, "measure")
        .otherwise("key")
    )
    return value_counts.groupBy(*_COLUMN_KEY).agg(
        n_values.alias("n_values"),
        when(is_date, "date")
        .when(is_numeric, "number")
        .otherwise("text")
        .alias("kind"),
        role.alias("suggested"),
    )


def _compute_overlaps(value_counts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the histogram intersection of each extract field with each column of its target."""
    frequencies = lookup_join(
        value_counts.dropna(subset=["value"]), profiles, _COLUMN_KEY, nulls_match=True
    )
    frequencies = frequencies.select(
        *_COLUMN_KEY, "value", (col("n") / col("n_values")).alias("share")
    )
    is_target = col("origen").isNull()
    targets = frequencies.filter(is_target).drop("origen")
    targets = targets.withColumnsRenamed(
        {"position": "column", "share": "column_share"}
    )
    return (
        lookup_join(
            frequencies.filter(~is_target), targets, ["id_parametro", "value"], "inner"
        )
        .groupBy(*_COLUMN_KEY, "column")
        .agg(F.round(F.sum(least("share", "column_share")), 6).alias("overlap"))
    )


def _match_fields_to_columns(
    overlaps: Iterable[Row],
    fields: Mapping[int, str | None],
    columns: Mapping[int, str | None],
) -> Iterator[tuple]:
    """Yield one-to-one (field, column, overlap) matches, given the data type at each position.

    Pairs are matched greedily by descending overlap. The rest are paired by type in positional
    order, with no overlap score, because a measure may differ in every row. Any field or column
    still unmatched is paired with None.
    """
    fields, columns = dict(fields), dict(columns)
    ranked = sorted(overlaps, key=lambda row: (-row.overlap, row.position, row.column))
    candidates = [
        (r.position, r.column, r.overlap) for r in ranked if r.overlap >= MIN_OVERLAP
    ]
    candidates += [
        (field, column, None)
        for field, column in product(sorted(fields), sorted(columns))
        if fields[field] == columns[column]
    ]
    for field, column, overlap in candidates:
        if field in fields and column in columns:
            del fields[field], columns[column]
            yield field, column, overlap
    yield from ((field, None, None) for field in sorted(fields))
    yield from ((None, column, None) for column in sorted(columns))


def _propose_rule_mapping(
    rule: Rule,
    column_names: list[str],
    fields: Mapping[int, Row],
    targets: Mapping[int, Row],
    overlaps: Iterable[Row],
) -> Iterator[tuple]:
    field_types = {position: profile.kind for position, profile in fields.items()}
    column_types = {
        i: targets[i].kind if i in targets else None for i in range(len(column_names))
    }
    matches = list(_match_fields_to_columns(overlaps, field_types, column_types))
    date_positions = [
        i for i, name in enumerate(column_names) if name.upper() in CUT_DATE_NAMES
    ]
    positional_mapping = enumerate(
        [
            *date_positions,
            *(i for i in range(len(column_names)) if i not in date_positions),
        ]
    )
    is_aligned = len(date_positions) == 1 and {row[:2] for row in matches} == set(
        positional_mapping
    )

    for field, column, overlap in matches:
        profile = targets.get(column) or fields.get(field)
        role = profile.suggested if profile else "key"
        if column in date_positions:
            role = "cut_date"
        elif column is not None and rule.names_measure(column_names[column]):
            role = "measure"
        elif role == "cut_date" and date_positions:
            role = "key"
        source = (None, None) if field is None else (field + 1, fields[field].name)
        target = (None, None) if column is None else (column + 1, column_names[column])
        yield *source, *target, role, overlap, is_aligned


def recon_column_mapping(
    spark: SparkSession, data_dir: str, period: Period = THROUGH_2024
) -> DataFrame:
    """Propose a column mapping and roles for each rule whose extract and target are misaligned."""
    proposals = propose_mappings(Tables(spark, data_dir), period)
    return proposals.filter(~col("lines_up")).drop("lines_up")
