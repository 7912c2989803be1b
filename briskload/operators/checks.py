"""Declarative column checks and the quality gate.

A check spec is a small table of rules ``(check_id, column_name, check_name, equal_to,
tolerance)``. ``null_check`` observes the number of NULLs in a column and ``unique_check`` the
surplus copies of its non-NULL values (NULLs are never duplicates). A rule passes when
``|observed - equal_to| <= tolerance * equal_to``, a NULL tolerance meaning none. All rules are
evaluated in one aggregate over the batch, grouped by run date when a job checks many days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHECK_NAMES = ("null_check", "unique_check")


class GateFailed(RuntimeError):
    """A batch broke a column check, so the load stopped before touching the target."""

    def __init__(self, message: str, ds=None, report=None):
        super().__init__(message)
        self.ds = ds
        self.report = report or []


def read_rules(checks: DataFrame, columns: list[str]) -> list:
    """Collect and validate the rules; an unknown check name or column fails the job."""
    rows = checks.collect()
    for r in rows:
        if r["check_name"] not in CHECK_NAMES:
            raise ValueError(f"unknown check {r['check_name']!r} in rule {r['check_id']}")
        if r["column_name"] not in columns:
            raise ValueError(f"rule {r['check_id']} checks unknown column {r['column_name']!r}")
    return sorted(rows, key=lambda r: r["check_id"])


def null_count(c: str) -> Column:
    return F.count_if(F.col(c).isNull())


def surplus_count(c: str) -> Column:
    return F.count(F.col(c)) - F.count_distinct(F.col(c))


def observed(df: DataFrame, rules: list, by: list[str] = ()) -> DataFrame:
    """One row per (group, rule): ``by`` columns, ``check_id``, ``observed`` and the group's
    row count ``batch_rows``."""
    if not rules:
        return df.select(*by).limit(0).withColumns(
            {"check_id": F.lit(None).cast("bigint"), "observed": F.lit(None).cast("bigint"),
             "batch_rows": F.lit(None).cast("bigint")})
    metric = {"null_check": null_count, "unique_check": surplus_count}
    # each metric is computed once, however many rules look at it
    numbers = {pair: i for i, pair in enumerate(dict.fromkeys((r["column_name"], r["check_name"]) for r in rules))}
    aggs = [metric[check](column).cast("bigint").alias(f"m{i}") for (column, check), i in numbers.items()]
    grouped = df.groupBy(*by).agg(F.count("*").alias("batch_rows"), *aggs)
    pairs = ", ".join(f"{i}, m{i}" for i in numbers.values())
    metrics = grouped.select(*by, "batch_rows", F.expr(f"stack({len(numbers)}, {pairs}) as (_metric, observed)"))
    wanted = df.sparkSession.createDataFrame(
        [(int(r["check_id"]), numbers[r["column_name"], r["check_name"]]) for r in rules], "check_id bigint, _metric int")
    return metrics.join(F.broadcast(wanted), "_metric").select(*by, "batch_rows", "check_id", "observed")


def evaluate(df: DataFrame, checks: DataFrame, by: list[str] = (),
             with_rows: bool = False) -> DataFrame:
    """The gate report: every rule with its observed value, ``passed`` and ``gate_passed``.

    ``with_rows`` adds each group's row count, so a load learns its batch size from the same
    aggregate.
    """
    rules = read_rules(checks, df.columns)
    obs = observed(df, rules, by)
    spec = F.broadcast(checks.select("check_id", "column_name", "check_name",
                                     "equal_to", "tolerance"))
    report = obs.join(spec, "check_id")
    allowed = F.coalesce(F.col("tolerance"), F.lit(0.0)) * F.col("equal_to")
    passed = F.abs(F.col("observed") - F.col("equal_to")) <= allowed
    report = report.withColumn("passed", passed)
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    report = report.withColumn("gate_passed", F.bool_and("passed").over(group))
    return report.select(*by, "check_id", "column_name", "check_name", "equal_to",
                         "tolerance", "observed", "passed", "gate_passed",
                         *(["batch_rows"] if with_rows else []))


def gate_rows(df: DataFrame, checks: DataFrame, by: list[str] = ()) -> list[dict]:
    """The gate's verdict per (group, rule) from one aggregate over ``df``.

    The rules are on the driver already and there is one result row per group and rule, so
    the pass test runs there rather than in a join and a window over the cluster. Each dict
    holds the ``by`` values, the rule, ``observed``, ``passed`` and the group's ``batch_rows``.
    """
    rules = read_rules(checks, df.columns)
    spec = {r["check_id"]: r for r in rules}
    out = []
    for row in observed(df, rules, by).collect():
        rule = spec[row["check_id"]]
        allowed = (rule["tolerance"] or 0.0) * rule["equal_to"]
        item = {b: row[b] for b in by}
        item.update(check_id=rule["check_id"], column_name=rule["column_name"],
                    check_name=rule["check_name"], equal_to=rule["equal_to"],
                    tolerance=rule["tolerance"], observed=row["observed"],
                    passed=abs(row["observed"] - rule["equal_to"]) <= allowed,
                    batch_rows=row["batch_rows"])
        out.append(item)
    return out


def first_failure(report_rows: list, by: str = "ds"):
    """The smallest group value whose gate failed, or None."""
    failed = [r[by] for r in report_rows if not r["passed"]]
    return min(failed) if failed else None
