"""Sales fact maintenance: ownership, watermarks, and the derived inventory and recommendations.

Ownership can pass from full rebuilds to incremental runs, and from either to a streaming job. Any other transfer
could double-count or lose sales and is rejected.
"""

from dataclasses import dataclass, replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.errors import SalesFactOwnershipError
from stocktide.functions.times import utc_now
from stocktide.mart.store import LoadTransaction, Version, WrittenBatch
from stocktide.mart.tables import INVENTORY, RESTOCK, SALES_FACT, Table
from stocktide.operators import inventory, order_status, restock
from stocktide.operators.candidates import candidates, non_candidates
from stocktide.policy import Policy

FULL_RUNS = "full rebuilds"
INCREMENTS = "increments"

# The sales fact plus the number of the last run that added to each row. Unnumbered runs are not tracked.
TRACKED_FACT = replace(
    SALES_FACT.plus(last_run="int"), optional=(*SALES_FACT.optional, "last_run")
)
# Status changes already applied to the fact. They also apply to orders processed later.
APPLIED_CHANGES = Table(
    "applied_status_changes",
    {
        "order_id": "string",
        "order_status": "string",
        "changed_at": "timestamp_ntz",
        "update_id": "bigint",
        "day": "date",
    },
    key=("update_id",),
    day="day",
)


@dataclass(frozen=True)
class FactState:
    """Metadata committed with the sales fact, so any job can determine what it contains.

    Attributes:
        keeper: the job type that owns the fact.
        after, through: bounds of the purchase time range already processed; None means unbounded. A streaming job
            processes data arriving beyond ``through``.
        furthest: the latest purchase time processed by any full rebuild.
        decided_at: the run time of the latest snapshot and recommendations, if they are in sync with the fact.
    """

    keeper: str | None = None
    after: datetime | None = None
    through: datetime | None = None
    furthest: datetime | None = None
    decided_at: datetime | None = None

    @classmethod
    def of(cls, version: Version) -> "FactState":
        fields = dict(version.state.get(SALES_FACT.name, {}))
        return cls(
            fields.pop("keeper", None),
            **{name: datetime.fromisoformat(value) for name, value in fields.items()},
        )


def note(load: LoadTransaction, **changes: str | datetime | None) -> None:
    """Update ``FactState`` fields within the ``load`` transaction."""
    fields = vars(replace(FactState.of(load), **changes))
    load.state[SALES_FACT.name] = {
        name: str(value) for name, value in fields.items() if value is not None
    }


def check_fact_ownership(
    version: Version, owner: str, *allowed_predecessors: str
) -> FactState:
    """Return the fact's state if ``owner`` owns it or can take it over from one of ``allowed_predecessors``.

    Raises ``SalesFactOwnershipError`` if ownership cannot be acquired.
    """
    state = FactState.of(version)
    if state.keeper == owner:
        return state
    if state.keeper not in (None, *allowed_predecessors):
        raise SalesFactOwnershipError(
            f"the sales fact is kept by {state.keeper}; use another warehouse for {owner}"
        )
    if version.periods(SALES_FACT) and state.through is None:
        raise SalesFactOwnershipError(
            "it is not known which purchases the sales fact holds, so adding to it could count them twice"
        )
    if (
        state.keeper == FULL_RUNS
        and state.through is not None
        and state.through > utc_now()
    ):
        raise SalesFactOwnershipError(
            f"the sales fact holds a purchase dated {state.through}, so {owner} would miss all until then"
        )
    return state


def acquire_fact_ownership(
    load: LoadTransaction, owner: str, *allowed_predecessors: str
) -> FactState:
    """Transfer ownership of the fact to ``owner`` if allowed, and return the previous state."""
    state = check_fact_ownership(load, owner, *allowed_predecessors)
    note(load, keeper=owner)
    return state


def with_applied_changes(version: Version, orders: DataFrame) -> DataFrame:
    """Apply the fact's recorded status changes to ``orders``. Most orders have none and skip the shuffle."""
    if not version.periods(APPLIED_CHANGES):
        return orders
    changes = version.read(APPLIED_CHANGES)
    candidate_orders = candidates(orders, changes, "order_id")
    unchanged_orders = non_candidates(orders, changes, "order_id")
    return order_status.with_current_status(
        candidate_orders, order_status.latest_updates(changes)
    ).union(unchanged_orders)


def add_sales(load: LoadTransaction, new_sales: DataFrame) -> WrittenBatch:
    """Merge daily sales into the fact, adding to existing daily totals instead of overwriting them."""
    if "last_run" not in new_sales.columns:
        new_sales = new_sales.withColumn("last_run", F.lit(None))
    note(load, decided_at=None)
    aggregations = {name: F.sum(name) for name in SALES_FACT.values} | {
        "last_run": F.max("last_run")
    }
    return load.accumulate(TRACKED_FACT, new_sales, aggregations)


def add_sales_and_refresh_restock(
    load: LoadTransaction, new_sales: DataFrame, run_ts: datetime | None, policy: Policy
) -> int:
    """Add daily sales to the fact, refresh inventory and recommendations, and return the recommendation count."""
    is_in_sync = FactState.of(load).decided_at is not None
    batch = add_sales(load, new_sales)
    return refresh_restock(load, batch.rows if is_in_sync else None, run_ts, policy)


def refresh_restock(
    load: LoadTransaction,
    unit_deltas: DataFrame | None,
    run_ts: datetime | None,
    policy: Policy,
) -> int:
    """Refresh the latest inventory snapshot and recommendations from the fact, and return the product count.

    If ``unit_deltas`` since the last snapshot are given, only that snapshot and one demand window of the fact are read.
    All recommendations are recomputed, since the window also advances for products without new sales. They are dated
    by ``run_ts``, falling back to the last sale date, but never earlier than the mart's existing recommendations.
    """
    last_sale_date = load.last_day(SALES_FACT) or date.min
    last_run_ts = datetime.combine(load.last_day(RESTOCK) or date.min, time.min)
    run_ts = max(run_ts or datetime.combine(last_sale_date, time.min), last_run_ts)
    if unit_deltas is None:
        snapshot = inventory.build_snapshot(
            load.read(SALES_FACT), policy, last_sale_date
        )
    else:
        snapshot = inventory.advance_snapshot(
            load.read_last_day(INVENTORY), unit_deltas, policy, last_sale_date
        )
    snapshot = load.replace(
        INVENTORY, snapshot.filter("cumulative_qty_sold > 0"), since=last_sale_date
    ).rows
    recent_sales = load.read_since(
        SALES_FACT,
        date.fromordinal(max(1, last_sale_date.toordinal() - policy.rolling_days + 1)),
    )
    recommendations = restock.build_recommendations(
        recent_sales, snapshot, run_ts, policy, last_sale_date, to_last_sale=True
    )
    note(load, decided_at=run_ts)
    return load.replace(RESTOCK, recommendations, since=run_ts.date()).row_count
