from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from lotflow.llm import recipe
from lotflow.llm.curriculum import training_order, with_training_positions
from tests.llm import by_hand
from tests.llm.support import collect_sorted_by_id, make_document, generate_text, table
from tests.support import setting

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def test_mix_caps_targets_and_redistributes_excess(spark):
    doc_counts = {"B": 4, "a": 300, "b": 120, "empty": 0, "z": 25, "é": 40, None: 90}
    rows = [
        (source, generate_text(n, 1 + n % 30))
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    rows = [
        make_document(n, text, source=source)
        for n, (source, text) in enumerate([*rows, ("empty", None), ("a", " ")])
    ]
    docs = table(
        spark,
        "documents",
        [*rows, rows[10], rows[10], make_document(None, "no id", source="b")],
    )
    result = collect_sorted_by_id(recipe.apply_training_mix(docs))

    sizes, sampled_sizes = Counter(), Counter()
    for row in result:
        sizes[row["source"]] += len(by_hand.words(row["text"]))
        sampled_sizes[row["source"]] += row["taken"]
    targets = by_hand.compute_mix_targets(
        sizes, dict(zip(doc_counts, [5, 2, 1] * 3)), Fraction(3, 2), 2
    )
    assert (
        len(result) == len(rows) + 3
        and 2 < sum(targets[source] == 2 * sizes[source] for source in sizes) < 7
    )
    for row in result:
        source = row["source"]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert (
            row["taken"] in (0, row["size"], 2 * row["size"])
            and abs(sampled_sizes[source] - targets[source]) <= 15
        )

    with setting(spark, "spark.sql.shuffle.partitions", 3):
        repartitioned_result = collect_sorted_by_id(
            recipe.apply_training_mix(docs.repartition(5))
        )
    assert sorted(repartitioned_result, key=str) == sorted(result, key=str)


def test_training_order_follows_schedule_integrals(spark):
    schedules = {
        "early": [4.0, 0.0],
        "late": [0.0, 0.0, 8.0],
        "middle": [0.0, 3.0, 3.0, 0.0],
        "flat": [2.0, 2.0],
    }
    rows = [
        make_document(
            n, "five words in this text", source=[*schedules, "unlisted"][n % 5]
        )
        for n in range(1500)
    ]
    positions_df = with_training_positions(
        table(spark, "documents", rows),
        spark.createDataFrame(schedules.items(), SCHEDULE_SCHEMA),
        1.2,
        2,
    )
    ordered_rows = training_order(positions_df).toArrow().to_pylist()
    assert [row["position"] for row in ordered_rows] == sorted(
        row["position"] for row in ordered_rows
    )
    assert Counter(row["source"] for row in ordered_rows) == dict.fromkeys(
        schedules, 450
    )
    for source, weights in schedules.items():
        source_rows = [row for row in ordered_rows if row["source"] == source]
        assert [row["epoch"] for row in source_rows] == [0] * 300 + [1] * 150
        for cutoff in (0.1, 0.4, 0.5, 0.75, 0.95):
            grid = np.linspace(0, cutoff, 2001)
            expected_fraction = (
                np.trapezoid(
                    np.interp(grid, np.linspace(0, 1, len(weights)), weights), grid
                )
                / 2
            )
            assert sum(
                row["position"] <= cutoff for row in source_rows
            ) == pytest.approx(450 * expected_fraction, abs=0.51)


@pytest.mark.parametrize(
    "schedules", [[[1.0]], [[1.0, -1.0]], [[1.0, None]], [[1.0, 1.0], [2.0, 2.0]]]
)
def test_rejects_invalid_schedules(spark, schedules):
    schedules_df = spark.createDataFrame(
        [("web", schedule) for schedule in schedules], SCHEDULE_SCHEMA
    )
    with pytest.raises(ValueError, match="one schedule"):
        with_training_positions(
            table(spark, "documents", [make_document(1, "text")]), schedules_df
        )
