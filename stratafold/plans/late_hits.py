"""Apply late-arriving hits to all web models."""

from pyspark.sql import DataFrame

from stratafold.models.metrics import ArrayModel
from stratafold.parallel import run_in_parallel
from stratafold.plans.catch_up import WebModel, get_web_models
from stratafold.scratch import stage_with_totals
from stratafold.tables import Warehouse


def apply_late_hits(
    warehouse: Warehouse, events: DataFrame, devices: DataFrame, late_events: DataFrame
) -> None:
    """Update the stored web tables with `late_events`, which must also be included in `events`.

    Date lists are repaired from the late hits alone. The arrays hold distinct counts, so their
    affected rows are recomputed from `events`. Both updates are idempotent, so an interrupted
    run is safe to retry.
    """
    staged_late_events, bounds, _ = stage_with_totals(
        late_events, earliest="to_date(min(event_time))"
    )
    if bounds["earliest"] is None:
        return

    def repair_model(model: WebModel) -> None:
        if isinstance(model, ArrayModel):
            model.restate(warehouse, events, staged_late_events)
            return
        snapshot_days = model.stored_days(warehouse.table(model.spec))
        if affected_days := [day for day in snapshot_days if day >= bounds["earliest"]]:
            model.repair(warehouse, staged_late_events, affected_days)

    run_in_parallel(warehouse.spark, repair_model, get_web_models(devices))
