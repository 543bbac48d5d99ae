"""Inspect versioned tables and simulate an interrupted update by deleting the last commit."""

import json
from pathlib import Path

import pyarrow.parquet as pq


def list_commits(table_path: Path) -> list[Path]:
    return sorted(
        Path(table_path).glob("_commits/*.json"), key=lambda path: int(path.stem)
    )


def delete_last_commit(table_path: Path) -> None:
    commit_path = list_commits(table_path)[-1]
    commit_path.unlink()
    commit_path.with_name(f".{commit_path.name}.crc").unlink(missing_ok=True)


def count_latest_version_rows(table_path: Path) -> int:
    commit = json.loads(list_commits(table_path)[-1].read_text())
    folders = [
        name
        for day_folders in commit["days"].values()
        for name in day_folders
        if name.startswith(f"version={commit['version']}-")
    ]
    return sum(
        pq.ParquetFile(file).metadata.num_rows
        for name in folders
        for file in Path(table_path, name).glob("part-*")
    )
