"""Single requests that skip stored cells give the rows of a whole scan. The catalogs are made up."""

import json
import random

import pytest

from shelfmatch.operators import vectors
from shelfmatch.operators.search.skipping import StoredCells, assign_cells, cell_extents
from shelfmatch.operators.staging import stage
from shelfmatch.plans.recommendations import recommend, recommend_ratio
from shelfmatch.plans.shop import EXAMPLE_ITEM, EXAMPLE_PRODUCT, EXAMPLE_USER
from shelfmatch.plans.similarity import similar_items
from shelfmatch.sources import vector_cells
from shelfmatch.sources.store import InvalidInputError, Outputs
from tests import shops
from tests.support import assert_job_matches_sql, dot, rows_of, create_vector_df

GUEST = 1
ZERO_MEAN = 5001
CONSTANT = 5002
LONER = 5003
CELL_TABLE_BY_JOB = {
    "recommend": "center_cells",
    "recommend_ratio": "ratio_cells",
    "similar_items": "centered_cosine_cells",
    "similar_items_raw": "cosine_cells",
}


@pytest.fixture(autouse=True)
def small_cells(settings):
    settings({"spark.shelfmatch.search.cellRows": 32})


def catalog():
    """Ragged vectors with both signs, and enough copies of the example items for their ties to span cells."""
    chance = random.Random(3)
    ranges = {"brand": (0, 900), "price": (-200, 700), "fabric": (1, 40), "fit": (1, 5)}
    items = {
        item: {
            name: chance.randrange(*ranges[name])
            for name in ranges
            if name == "fit" or chance.random() > 0.03
        }
        for item in range(1, 1200)
    }
    items |= dict.fromkeys([*range(60, 140), EXAMPLE_ITEM], items[EXAMPLE_PRODUCT])
    return items | {
        ZERO_MEAN: {"brand": 4, "price": -4},
        CONSTANT: {"brand": 2, "fit": 2},
        LONER: {"a": 1, "b": 2},
    }


def write_shop(folder, items):
    lines = [
        (item, json.dumps(values | {"ItemID": item})) for item, values in items.items()
    ]
    ratings = [(EXAMPLE_USER, item, 4.0) for item in (3, 8)] + [
        (GUEST, item, 2.0) for item in items if item % 100
    ]
    return shops.write(folder, {"vector_lines": lines, "ratings": ratings})


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("cells"), catalog())


@pytest.fixture(scope="module")
def out_dirs(tmp_path_factory):
    return {name: str(tmp_path_factory.mktemp(name)) for name in CELL_TABLE_BY_JOB}


@pytest.mark.parametrize("name", CELL_TABLE_BY_JOB)
def test_a_request_on_stored_cells_matches_its_statement(
    spark, data_dir, out_dirs, side_by_side, name
):
    def check(job):
        assert_job_matches_sql(spark, job, data_dir, out_dir=out_dirs[job])
        assert (
            Outputs(spark, out_dirs[job])
            .table(CELL_TABLE_BY_JOB[job])
            .read()
            .select("cell")
            .distinct()
            .count()
            > 16
        )

    side_by_side(check, name)


@pytest.mark.parametrize("unit_length", [False, True])
def test_no_member_scores_above_the_ceiling_of_its_cell(spark, unit_length):
    to_unit = vectors.unit_vectors if unit_length else None
    members = stage(assign_cells(create_vector_df(spark, catalog()), to_unit)).df
    cells = StoredCells(members, stage(cell_extents(members, to_unit)).df, unit_length)
    points = (to_unit(members) if to_unit else members).collect()
    for query in ({"brand": 0.6, "price": -0.8}, {"fabric": -0.8, "unknown": 0.6}):
        ceilings = dict(
            rows_of(
                cells.ceilings(
                    stage(spark.createDataFrame(query.items(), ["feature", "value"]))
                )
            )
        )
        for point in points:
            if query.keys() & point.names:
                assert (
                    dot(query, dict(zip(point.names, point.vals)))
                    <= ceilings[point.cell]
                )


@pytest.mark.parametrize("job", [similar_items, recommend])
def test_a_later_request_builds_nothing_and_reads_few_cells(
    spark, data_dir, out_dirs, monkeypatch, settings, job
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    out_dir = out_dirs[job.__name__]
    members_of = StoredCells._members_of
    read = []

    def counted(cells, chosen):
        members = members_of(cells, chosen)
        read.append(members.count())
        return members

    job(spark, data_dir, out_dir=out_dir)
    monkeypatch.delattr(vector_cells, "assign_cells")
    monkeypatch.delattr(vector_cells, "cell_extents")
    monkeypatch.setattr(StoredCells, "_members_of", counted)
    answer = job(spark, data_dir, item_id=7, out_dir=out_dir)
    plan = answer._jdf.queryExecution().executedPlan().toString()
    assert "In(cell" in plan or "EqualTo(cell" in plan
    assert 0 < sum(read) < len(catalog()) / 3
    assert rows_of(answer) == rows_of(job(spark, data_dir, item_id=7))


EDGE_CASE_REQUESTS = {
    "nearly everything rated": (recommend, {"user_id": GUEST}),
    "no profile": (recommend_ratio, {"user_id": 404}),
    "a list longer than the catalog": (similar_items, {"item_id": 7, "k": 5000}),
    "a constant item": (similar_items, {"item_id": CONSTANT}),
    "no shared feature": (similar_items, {"item_id": LONER}),
    "no such id": (similar_items, {"item_id": "unknown"}),
}


@pytest.mark.parametrize("name", EDGE_CASE_REQUESTS)
def test_odd_requests_get_the_rows_of_a_scan(spark, data_dir, out_dirs, name):
    job, options = EDGE_CASE_REQUESTS[name]
    found = job(spark, data_dir, out_dir=out_dirs[job.__name__], **options)
    assert rows_of(found) == rows_of(job(spark, data_dir, **options))


def test_a_new_export_gets_new_cells_even_if_their_first_build_is_stopped(
    spark, tmp_path, stopped_at
):
    items, out_dir = catalog(), str(tmp_path / "out")
    similar_items(spark, write_shop(tmp_path / "shop", items), 7, out_dir=out_dir)
    changed = write_shop(tmp_path / "shop", items | {9000: items[7]})
    with stopped_at(f"{out_dir}/centered_cosine_extents"):
        similar_items(spark, changed, 7, out_dir=out_dir)
    assert (7, 1, 9000, 1.0) in rows_of(
        similar_items(spark, changed, 7, out_dir=out_dir)
    )


def test_zero_mean_vectors_are_sought_once_and_fail_every_strict_request(
    spark, data_dir, tmp_path
):
    for _ in range(2):
        with pytest.raises(InvalidInputError, match="zero_mean_vectors"):
            recommend_ratio(spark, data_dir, strict=True, out_dir=str(tmp_path))
    assert len(list((tmp_path / "zero_mean_vectors").iterdir())) == 1
