"""Seasonal continuity of clusters and the text report.

A cluster's months are *core* when it has more than ``threshold`` days in them and *extreme*
when it has 1 to ``threshold``. Going round the year from December to January, a step of more
than one month between successive core months is a gap. All of it is array arithmetic on one row
per cluster (its 12 monthly counts), so it needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyday.constants import (EXTREME_SUFFIX, STATUS_BLOCK, STATUS_INSUFFICIENT, STATUS_SINGLE,
                              STATUS_TRANS, THRESHOLD_DAYS)
from keyday.operators.calendar import month_abbr


def _months() -> Column:
    return F.sequence(F.lit(1), F.lit(12))


def core_months(counts: Column, threshold: Column) -> Column:
    return F.filter(_months(), lambda m: F.element_at(counts, m) > threshold)


def extreme_months(counts: Column, threshold: Column) -> Column:
    return F.filter(_months(), lambda m: (F.element_at(counts, m) >= 1) & (F.element_at(counts, m) <= threshold))


def gap_steps(core: Column) -> Column:
    """Steps above one month between successive core months, the wrap step last."""
    k = F.size(core)
    steps = F.transform(
        F.sequence(F.lit(1), F.greatest(k, F.lit(1))),
        lambda i: F.when(i < k, F.element_at(core, i + 1) - F.element_at(core, i))
        .otherwise(F.element_at(core, 1) + 12 - F.element_at(core, k)))
    return F.when(k >= 2, F.filter(steps, lambda s: s > 1)).otherwise(F.array().cast("array<int>"))


def status(core: Column, n_gaps: Column, extreme: Column) -> Column:
    n_core = F.size(core)
    base = (F.when(n_core == 1, F.lit(STATUS_SINGLE))
            .when(n_gaps <= 1, F.lit(STATUS_BLOCK))
            .otherwise(F.lit(STATUS_TRANS)))
    suffixed = F.when(F.size(extreme) > 0, F.concat(base, F.lit(EXTREME_SUFFIX))).otherwise(base)
    return F.when(n_core == 0, F.lit(STATUS_INSUFFICIENT)).otherwise(suffixed)


def continuity(wide: DataFrame, keys, labelling=("algorithm",), threshold=THRESHOLD_DAYS) -> DataFrame:
    """Per cluster: core and extreme months, gap steps, number of gaps and status.

    ``wide`` holds one row per cluster with ``counts``, its 12 monthly day counts.
    ``threshold`` is a number or a column name (a threshold per row).
    """
    keys, labelling = list(keys), list(labelling)
    t = F.col(threshold) if isinstance(threshold, str) else F.lit(int(threshold))
    core = core_months(F.col("counts"), t)
    out = wide.select("*", core.alias("core_months"),
                      extreme_months(F.col("counts"), t).alias("extreme_months"))
    out = out.withColumn("gaps", gap_steps(F.col("core_months")))
    out = out.withColumn("n_gaps", F.size("gaps"))
    return out.withColumn("status", status(F.col("core_months"), F.col("n_gaps"), F.col("extreme_months")))


def report_cluster_lines(rep_status: DataFrame) -> DataFrame:
    """The five lines of one cluster: date, weight, status, extreme months and an empty line.

    Input rows carry Cluster, Month, Day, Total_Days, status, extreme_months and counts.
    """
    ext = F.transform(
        F.col("extreme_months"),
        lambda m: F.format_string("%s (%d days)", month_abbr(m), F.element_at(F.col("counts"), m)))
    extreme_line = F.when(
        F.size("extreme_months") > 0,
        F.concat(F.lit("    - Extreme Event Days      : Baseline continuity preserved. "
                       "Outlier days recorded in: "), F.array_join(ext, ", "), F.lit(".")),
    ).otherwise(F.lit("    - Extreme Event Days      : Zero outlier profile instances recorded "
                      "outside core seasonal continuity blocks."))
    lines = F.array(
        F.format_string("  ▶ Cluster %d: Represented by Date %s-%02d",
                        F.col("Cluster"), month_abbr(F.col("Month")), F.col("Day")),
        F.format_string("    - Total Days Covered      : %d days", F.col("Total_Days")),
        F.concat(F.lit("    - Seasonal Continuity     : "), F.col("status")),
        extreme_line,
        F.lit(""),
    )
    return rep_status.withColumn("_lines", lines)


RULE_EQ = "=" * 72
RULE_DASH = "-" * 72
REPORT_TITLE = "REPRESENTATIVE DAY AND SEASONAL CONTINUITY REPORT"


def report_lines(rep_status: DataFrame, keys, methods) -> DataFrame:
    """Numbered report lines per series: banner, then one block per method in the given order.

    ``rep_status`` has one row per series, Algorithm and Cluster with the report fields.
    """
    keys = list(keys)
    order = F.coalesce(*[F.when(F.col("Algorithm") == m, F.lit(i)) for i, m in enumerate(methods)])
    rows = report_cluster_lines(rep_status.where(F.col("Algorithm").isin(list(methods))))
    blocks = rows.groupBy(*keys, "Algorithm").agg(
        F.first(order).alias("_order"),
        F.array_sort(F.collect_list(F.struct("Cluster", "_lines"))).alias("_clusters"))
    block_lines = F.concat(
        F.array(F.concat(F.lit("## ALGORITHM: "), F.upper(F.col("Algorithm")))),
        F.flatten(F.transform("_clusters", lambda c: c["_lines"])),
        F.array(F.lit(RULE_DASH)))
    per_series = blocks.select(*keys, "_order", block_lines.alias("_block")).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_order", "_block"))).alias("_blocks"))
    all_lines = F.concat(F.array(F.lit(RULE_EQ), F.lit(REPORT_TITLE), F.lit(RULE_EQ), F.lit("")),
                         F.flatten(F.transform("_blocks", lambda b: b["_block"])))
    return per_series.select(*keys, F.posexplode(all_lines).alias("_i", "line")).select(
        *keys, (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def radar_points(wide: DataFrame, keys, labelling=("algorithm",), limit_days=THRESHOLD_DAYS) -> DataFrame:
    """Thirteen points per cluster: months 1..12 at angle 2*pi*(m-1)/12, then January again."""
    keys, labelling = list(keys), list(labelling)
    pts = wide.select(*keys, *labelling, "cluster", "counts",
                      F.explode(F.sequence(F.lit(0), F.lit(12))).alias("point"))
    m0 = F.col("point") % 12
    return pts.select(*keys, *labelling, "cluster", F.col("point").cast("int").alias("point"),
                      (m0 + 1).cast("int").alias("month"),
                      (F.lit(2.0) * F.pi() * m0 / F.lit(12.0)).alias("angle"),
                      F.element_at(F.col("counts"), (m0 + 1).cast("int")).cast("long").alias("n_days"),
                      F.lit(int(limit_days)).alias("limit_days"))
