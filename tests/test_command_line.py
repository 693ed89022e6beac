from pathlib import Path

import wildgrid
from wildgrid.__main__ import main
from wildgrid.jobs import all_jobs


def test_every_job_is_listed_and_documented(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    readme = (Path(wildgrid.__file__).parent.parent / "README.md").read_text()
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []


def test_run_command_accepts_options_and_writes_output(spark, world, tmp_path):
    main(
        [
            "run",
            "occurrence_bins",
            world.folder,
            "size=10",
            "--output",
            str(tmp_path / "bins"),
        ]
    )
    summary_df = spark.read.parquet(str(tmp_path / "bins")).selectExpr(
        "sum(records)", "max(xmax - xmin)"
    )
    assert summary_df.first() == (len(world.sightings), 10)


def test_sql_command_runs_script_and_prints_last_result(spark, world, tmp_path, capsys):
    script = tmp_path / "parcels.sql"
    script.write_text(
        "SET least=0; SELECT count_if(ST_Area(ST_Ground(geom)) > ${least}) FROM protected_areas;"
    )
    main(["sql", str(script), world.folder])
    assert f" {len(world.parcels)}|" in capsys.readouterr().out
