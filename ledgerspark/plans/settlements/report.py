"""Build the settlement report: the distinct items of a run, sorted by id descending."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import normalize_text
from ledgerspark.operators.documents import good
from ledgerspark.operators.envelopes import aggregate_json_arrays
from ledgerspark.operators.layout import get_hot_group_threshold
from ledgerspark.operators.ordered import with_rank
from ledgerspark.plans.settlements.items import (
    FIELDS,
    SETTLEMENT_REPORT_ID,
    SNAPSHOT_KEYS,
    distinct_items,
    parse_item_elements,
    filter_snapshot_reports,
)
from ledgerspark.sources.schemas import ITEM_DOCUMENTS, to_column_name
from ledgerspark.sources.scratch import checkpoint


def report_sort_keys() -> list[Column]:
    """Return ascending sort keys that order by id descending (nulls last), then normalized symbol (nulls first)."""
    return [F.expr(f"coalesce(-bigint(id), {1 << 32})"), normalize_text("symbol")]


def build_report_rows(reports: DataFrame) -> DataFrame:
    """Build each snapshot's report as rows with a `sort_rank`, a format that scales to reports of any size."""
    deduplicated = checkpoint(
        distinct_items(
            good(parse_item_elements(filter_snapshot_reports(reports))), SNAPSHOT_KEYS
        )
    )
    ranked = with_rank(deduplicated, SNAPSHOT_KEYS, report_sort_keys(), "sort_rank")
    return ranked.selectExpr(*SNAPSHOT_KEYS, "sort_rank", "copies", *FIELDS)


def has_skewed_runs(items: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any run is large enough that its deduplication should be spread across multiple tasks."""
    return (
        not items.groupBy(*keys)
        .count()
        .filter(F.col("count") > get_hot_group_threshold(items, items.count()))
        .isEmpty()
    )


def build_json_reports(
    runs: DataFrame, items: DataFrame, keys: Sequence[str], by_run: bool = False
) -> DataFrame:
    """Build one JSON report per distinct value of `keys` in `runs`. A run without items has null `data`.

    `by_run` deduplicates a run's items in the task that builds its report. This avoids the larger of two shuffles
    and is suitable when no run is skewed.
    """
    item_struct = F.expr(
        f"struct({', '.join(f'{to_column_name(key)} AS {key}' for key in ITEM_DOCUMENTS.fields)})"
    )
    if by_run:
        flagged_items = items.select(*keys, *FIELDS, F.lit(True).alias("is_item"))
        repartitioned = flagged_items.unionByName(
            runs.select(*keys), allowMissingColumns=True
        ).repartition(*keys)
        deduplicated = distinct_items(repartitioned, [*keys, "is_item"])
        arrays = aggregate_json_arrays(
            deduplicated,
            keys,
            report_sort_keys(),
            F.when(F.col("is_item"), item_struct),
        )
    else:
        arrays = aggregate_json_arrays(
            distinct_items(items, keys),
            keys,
            report_sort_keys(),
            item_struct,
            groups=runs,
        )
    return arrays.selectExpr(
        *keys,
        f"{SETTLEMENT_REPORT_ID} AS report_id",
        "data",
        "element_count AS item_count",
    )


def build_tenant_reports(reports: DataFrame) -> DataFrame:
    """Build one JSON report per snapshot, keeping tenants that share a timestamp separate."""
    snapshot_reports = filter_snapshot_reports(reports)
    return build_json_reports(
        snapshot_reports, good(parse_item_elements(snapshot_reports)), SNAPSHOT_KEYS
    )
