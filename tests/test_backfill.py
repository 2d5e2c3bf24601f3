"""Late shipment references against two full builds."""

from __future__ import annotations

from coldtrace import jobs
from coldtrace.layers import Layers
from coldtrace.plans.backfill import CorrectableFact, changed_legs
from tests.builders import leg, reading, shipment, write_raw


def test_corrections_give_the_fact_of_a_full_build(spark, tmp_path):
    # D1 reads 9 degrees on three legs, so it counts as drifted once the products of all three are known
    legs = [leg("L1"), leg("L2", "S2"), leg("L3", "S3"), leg("L4", "S3", 2, "D2")]
    readings = [reading(f"r{i}{t}", f"L{i}", "D2" if i == 4 else "D1", 900 * t, 9.0) for i in (1, 2, 3, 4) for t in (0, 1, 2)]
    rest = {"shipment_legs": legs, "sensor_readings": readings}
    late = write_raw(spark, str(tmp_path), shipments=[shipment(), shipment("S2"), shipment("S3", product=None, route=None)], **rest)
    full = write_raw(spark, str(tmp_path), shipments=[shipment(), shipment("S2"), shipment("S3")], **rest)
    fact = CorrectableFact(spark, Layers(spark, late), Layers(spark, late).shipments, str(tmp_path / "builds"))
    assert sorted(fact.fact().collect(), key=str) == sorted(jobs.leg_conditions(spark, late).collect(), key=str)

    corrections = Layers(spark, full).raw.shipments.where("shipment_id > 'S1'")
    changed = sorted(map(tuple, fact.apply(corrections.union(corrections)).collect()))
    assert changed == sorted(map(tuple, changed_legs(jobs.leg_conditions(spark, late), jobs.leg_conditions(spark, full)).collect()))
    # L1 and L2 belong to shipments that were right all along, but lose their verdict with the logger
    assert [(row[0], row[5], row[9]) for row in changed] == [
        ("L1", None, True), ("L2", None, True), ("L3", None, False), ("L4", True, False)]
    assert str(sorted(fact.fact().collect(), key=str)) == str(sorted(jobs.leg_conditions(spark, full).collect(), key=str))
    assert fact.apply(corrections).count() == 0 and fact.builds == 2
