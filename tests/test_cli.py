import pyarrow.parquet as pq

from shelfmatch.cli import build_parser, main


def test_cli_options_match_job_signatures():
    parse = build_parser().parse_args
    options = parse(
        "recommend_from_files vectors ratings 50 --item-id 7 --rating 4.5 --ids-only".split()
    )
    assert (
        options.user_id,
        options.item_id,
        options.rating,
        options.ids_only,
        options.k,
    ) == (50, 7, 4.5, True, 10)
    options = parse("prepare_catalog_files in out --drop a b --schema null".split())
    assert (options.drop, options.schema) == (["a", "b"], None)
    assert parse("stream_trending_items data --inbox events".split()).inbox == "events"


def test_cli_runs_job_and_saves_result(spark, toy_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfmatch.cli.build_session", lambda: spark)
    main(["first_rows", toy_dir, "--n", "3", "--save", str(tmp_path / "preview")])
    assert pq.read_table(tmp_path / "preview").num_rows == 3
