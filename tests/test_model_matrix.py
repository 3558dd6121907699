"""Category flags in one array column."""

from lendwise.operators.encode import fit_levels
from lendwise.plans.model_matrix import add_flags, place_flags


def test_thousands_of_levels(spark):
    rows = [(i, f"Level {i % 5000:04d}", ["b", "A", None][i % 3]) for i in range(6000)] + [(None, None, None)]
    table = spark.createDataFrame(rows, "id long, purpose string, type string")
    sources = ["type", "purpose"]
    places, length = place_flags(fit_levels(table, sources), sources)
    assert length == 1 + 4999
    assert {r.place: r.level for r in places.where("place < 3").collect()} == {0: "b", 1: "level_0001", 2: "level_0002"}
    flagged = add_flags(table, places, length, sources)
    assert flagged.columns == [*table.columns, "indicators"]
    for row in flagged.where("id % 997 = 0 OR id IS NULL OR id = 5000").collect():
        on = {i for i, flag in enumerate(row.indicators) if flag}
        wanted = {0} if row.type == "b" else set()
        assert len(row.indicators) == length and on == (wanted | {row.id % 5000} if row.id and row.id % 5000 else wanted)


def test_sources_without_levels(spark):
    table = spark.createDataFrame([(1, None), (2, None)], "id long, purpose string")
    places, length = place_flags(fit_levels(table, ["purpose"]), ["purpose"])
    assert length == 0 and [r.indicators for r in add_flags(table, places, length, ["purpose"]).collect()] == [[], []]
