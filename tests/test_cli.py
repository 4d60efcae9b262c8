import shutil

import pytest

from tallyhouse.cli import jobs, main
from tallyhouse.sinks.warehouse import Warehouse
from tests.helpers import assert_rows, write_inputs


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(jobs())


def test_fetched_indicator_can_be_loaded(spark, tmp_path):
    (tmp_path / "A_1.json").write_text('[{"pages": 1}, [{"date": "2020", "value": 2}]]')
    path_args = [
        "--data",
        str(tmp_path / "inputs"),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    main(
        [
            "fetch",
            "A",
            "--template",
            f"{tmp_path}/{{indicator_id}}_{{page}}.json",
            *path_args,
        ]
    )
    main(
        ["run", "load_indicator_feed", "--output", str(tmp_path / "result"), *path_args]
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_rows(result_df.selectExpr("year(year)", "value"), [(2020, 2)])


def test_stream_processes_backlog_and_preserves_session_config(
    spark, small_data_dir, tmp_path
):
    (tmp_path / "landing").mkdir()
    shutil.copyfile(
        f"{small_data_dir}/quake_files.parquet", tmp_path / "landing" / "1.parquet"
    )
    warehouse_dir = str(tmp_path / "warehouse")
    original_conf = spark.conf.getAll
    path_args = [
        "--landing",
        str(tmp_path / "landing"),
        "--data",
        small_data_dir,
        "--warehouse",
        warehouse_dir,
    ]
    main(["stream", "quake_daily", *path_args])
    assert Warehouse(spark, warehouse_dir).read("external_data.quake_daily").count() > 0
    assert spark.conf.getAll == original_conf


def test_run_accepts_job_options_and_rejects_unknown_options(spark, tmp_path):
    data_dir = write_inputs(tmp_path, csv_files=[(1, "a.csv", "one", "n\n1\nNA")])
    command = [
        "run",
        "csv_column_types",
        "--data",
        data_dir,
        "--output",
        f"{tmp_path}/result",
    ]
    main([*command, "--options", '{"missing": ["NA"]}'])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/result"), [("one", "n", 0, "bigint", 1)]
    )
    with pytest.raises(SystemExit, match="has no option absent"):
        main([*command, "--options", '{"absent": 1}'])


def test_run_rejects_warehouse_argument_if_job_does_not_use_it(
    spark, small_data_dir, tmp_path
):
    with pytest.raises(SystemExit, match="does not use a warehouse"):
        main(
            [
                "run",
                "grid_extent",
                "--data",
                small_data_dir,
                "--warehouse",
                str(tmp_path),
            ]
        )
