"""Unique key and not-null constraint checks that a batch must pass before it is published."""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stocktide.errors import ConstraintViolationError
from stocktide.mart.tables import Table


class AuditResult(NamedTuple):
    """The row count of a valid batch and the sorted list of periods it changes."""

    row_count: int
    periods: list[str]


class Checksum(NamedTuple):
    """A period's row count, whether all required values are non-null, and two sums of 64-bit row hashes."""

    row_count: int
    complete: bool
    sums: list[Decimal]


def _write_noop(rows: DataFrame) -> None:
    rows.write.format("noop").save(mode="overwrite")


def audit_batch(
    table: Table,
    batch: DataFrame,
    write: Callable[[DataFrame], None] = _write_noop,
    check_key: bool = True,
    arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> AuditResult:
    """Conform ``batch`` to the table schema, pass it to ``arrange`` and ``write``, and validate it during the write.

    Raises ``ConstraintViolationError`` after the write, naming the table and every violated constraint. The key check
    groups the batch by key, which requires a shuffle unless ``arrange``'s output is already partitioned by key.
    """
    rows = arrange(table.conform(batch))
    observation = Observation()
    rules = {f"nulls in {name}": f"{name} IS NULL" for name in table.required}
    if check_key:
        values = (F.expr(f"first({name}) AS {name}") for name in table.values)
        rows = rows.groupBy(*table.key).agg(F.expr("count(*) AS copies"), *values)
        rules |= _unique_key_rule(table)
    periods = F.expr(
        f"CAST(collect_set({table.period_sql}) AS array<string>) AS periods"
    )
    write(
        rows.observe(observation, F.expr(_counts_sql(rules)), periods).selectExpr(
            *table.columns
        )
    )
    return _check_violations(table, rules, **observation.get)


def audit_changes(table: Table, batch: DataFrame, existing: DataFrame) -> AuditResult:
    """Run the ``audit_batch`` checks and find periods where ``batch`` differs from ``existing``, in one grouping."""
    combined = (
        table.conform(batch)
        .selectExpr("*", "true AS new")
        .union(existing.selectExpr("*", "false AS new"))
    )
    change_conditions = (
        f"NOT {_side_value_sql(name, 'new')} <=> {_side_value_sql(name, 'NOT new')}"
        for name in table.values
    )
    is_changed = " OR ".join(["every(new)", *change_conditions])
    periods = f"array(min({table.period_sql}), max({table.period_sql}))"
    by_key = combined.groupBy(*table.key).agg(
        F.expr("count_if(new) AS copies"),
        F.expr(f"if({is_changed}, {periods}, NULL) AS periods"),
        *(F.expr(f"{_side_value_sql(name, 'new')} AS {name}") for name in table.values),
    )
    rules = {
        f"nulls in {name}": f"{name} IS NULL" for name in table.required
    } | _unique_key_rule(table)
    all_periods = "CAST(array_distinct(flatten(collect_set(periods))) AS array<string>)"
    return _check_violations(
        table,
        rules,
        *by_key.filter("copies > 0")
        .selectExpr(_counts_sql(rules), all_periods)
        .first(),
    )


def compute_checksums(table: Table, rows: DataFrame) -> dict[str, Checksum]:
    """Compute a ``Checksum`` for each period of ``rows`` in a single pass, without shuffling the input rows."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, isnull({name})" for name in table.columns)
    hash_sums = ", ".join(
        f"sum(CAST(xxhash64({seed}, {hash_inputs}) AS decimal(28,0)))"
        for seed in (1, 2)
    )
    is_complete = " AND ".join(
        ["true", *(f"{name} IS NOT NULL" for name in table.required)]
    )
    by_period = table.conform(rows).groupBy(F.expr(f"{table.period_sql} AS period"))
    checksums = by_period.agg(
        F.count("*"),
        F.expr(f"every({is_complete})"),
        F.expr(f"array({hash_sums}) AS sums"),
    )
    checksums = checksums.withColumn("period", F.col("period").cast("string"))
    return {period: Checksum(*metrics) for period, *metrics in checksums.collect()}


def _side_value_sql(column: str, side_condition: str) -> str:
    return f"max(if({side_condition}, {column}, NULL))"


def _unique_key_rule(table: Table) -> dict[str, str]:
    return {f"repeated keys ({', '.join(table.key)})": "copies > 1"}


def _counts_sql(rules: Mapping[str, str]) -> str:
    return f"array({', '.join(['count(*)', *(f'count_if({condition})' for condition in rules.values())])}) AS counts"


def _check_violations(
    table: Table,
    rules: Mapping[str, str],
    counts: Sequence[int],
    periods: Sequence[str],
) -> AuditResult:
    row_count, *violation_counts = counts
    if violations := [
        f"{count} {rule}" for rule, count in zip(rules, violation_counts) if count
    ]:
        raise ConstraintViolationError(table.name, violations)
    return AuditResult(row_count, sorted(periods))
