from pathlib import Path

import pytest

from tickloom.llm import __main__ as command_line


def test_query_writes_target_files_and_output(spark, sample_dir, folder, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        [
            "token_export",
            sample_dir,
            "--target",
            f"{folder}/my tokens",
            "--output",
            f"{folder}/out",
        ]
    )
    assert list(Path(folder, "my tokens").glob("*.tok"))
    assert (
        spark.read.parquet(f"{folder}/out").count()
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )


def test_rejects_target_for_query_that_writes_no_files(sample_dir, folder, capsys):
    with pytest.raises(SystemExit):
        command_line.main(["simhash_groups", sample_dir, "--target", folder])
    assert "stores nothing" in capsys.readouterr().err
