"""Incremental catch-up load of all web models over a date range."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from stratafold.models import activity, metrics, traffic
from stratafold.operators.unions import union_all
from stratafold.parallel import run_in_parallel
from stratafold.tables import Table, TableSpec, Warehouse

WebModel = activity.DateListModel | metrics.ArrayModel

# One row per completed load. The table's `marks` hold each model's watermark (last logged date).
LOAD_LOG = TableSpec(
    name="web_load_log",
    columns={
        "load_date": "date",
        "table_name": "string",
        "row_count": "bigint",
        "element_count": "bigint",
    },
)


def get_web_models(devices: DataFrame) -> list[WebModel]:
    """Return the five models that are loaded daily from web events."""
    date_list_models = [
        activity.USERS,
        activity.build_user_devices_model(devices),
        activity.HOSTS,
    ]
    return [*date_list_models, metrics.USER_ARRAYS, metrics.HOST_ARRAYS]


def catch_up(
    warehouse: Warehouse,
    events: DataFrame,
    devices: DataFrame,
    start_date: date,
    end_date: date,
    max_loads: int | None = None,
) -> DataFrame:
    """Load each day of an inclusive date range into every web model and return its log entries.

    Days are loaded in order. A missing table is first seeded as of the day before `start_date`,
    and a table skips any day that another job has already advanced it past. Each table commits
    its watermark with its rows, and each day is logged before the next starts, so a restart
    resumes where the previous run stopped. `max_loads` caps the number of table loads in this
    run, so that a backlog can be processed in limited time windows.
    """
    load_log = warehouse.table(LOAD_LOG)
    pending_loads = [
        (day, model)
        for day in traffic.days_between(start_date, end_date)
        for model in get_web_models(devices)
        if day.isoformat() > load_log.marks.get(model.spec.name, "")
    ][:max_loads]
    for day in sorted({day for day, _ in pending_loads}):
        pending_models = [
            model for load_date, model in pending_loads if load_date == day
        ]
        _load_and_log(warehouse, load_log, events, day, pending_models)
    return load_log.read().where(
        f"load_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )


def _load_and_log(
    warehouse: Warehouse,
    load_log: Table,
    events: DataFrame,
    day: date,
    models: Sequence[WebModel],
) -> None:
    def load_model(model: WebModel) -> DataFrame:
        table = warehouse.table(model.spec)
        if not table.exists:
            table = model.seed(warehouse, events, day - timedelta(days=1))
        watermark = model.loaded_through(table) or date.min
        if watermark > day:
            return load_log.read(partitions=[])
        if watermark < day:
            table = model.load_day(warehouse, events, day)
        return model.element_counts(table, day).selectExpr(
            f"DATE '{day}' AS load_date",
            f"'{model.spec.name}' AS table_name",
            "count(*) AS row_count",
            "coalesce(sum(elements), 0) AS element_count",
        )

    log_entries = union_all(run_in_parallel(warehouse.spark, load_model, models))
    load_log.append(log_entries, {model.spec.name: day.isoformat() for model in models})
