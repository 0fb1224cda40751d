"""Listing of a made-up study tree, against a full walk of it."""

from __future__ import annotations

import os

import pytest

from cohortpulse.sources import catalog
from cohortpulse.sources.tree import Folders, TreeReader, read_tree, tree_inventory

FILES = {
    "A/ORCA/ORCA_metadata.csv": 3, "A/ORCA/000004/phone/raw/dev/gps/2024-01-05 14_00_00.csv": 5, "A/ORCA/000004/phone/raw/dev/gps/_index": 0,
    "A/ORCA/000004/phone/raw/dev/gps/.hidden.csv": 1, "A/ORCA/000004/phone/.cache/raw/x": 1, "A/ORCA/000004/physio/raw/P_240105_A7.acq": 7,
    "A/ORCA/000004/physio/processed/old.csv": 2, "A/PINE/P 1+é%20/phone/raw/dev/calls/a b.csv": 4, "B/ORCA/OR9/mri/raw/s/1/x.dcm": 9, "notes.txt": 1,
}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    folder = tmp_path_factory.mktemp("tree") / "data"
    for name, size in FILES.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(b"x" * size)
    (folder / "A" / "ORCA" / "OR5" / "phone" / "raw").mkdir(parents=True)
    return str(folder)


def test_listing_equals_a_full_walk(spark, root):
    walked = {(os.path.join(folder, name), os.path.getsize(os.path.join(folder, name)))
              for folder, _, names in os.walk(root) for name in names if "/." not in os.path.join(folder, name)}
    files = read_tree(spark, root, tasks=2)
    rows = files.collect()
    assert {(row.path, row.size_bytes) for row in rows} == walked and len(rows) == len(walked) == 8
    for row in rows:
        folders = os.path.relpath(row.path, root).split("/")[:-1]
        assert [row.area, row.study, row.subject, row.data_type] == (folders + [None] * 4)[:4]
        assert row.modified_at.timestamp() == pytest.approx(os.path.getmtime(row.path), abs=1e-5)


def test_inventory_counts_empty_files(spark, root):
    found = tree_inventory(catalog.file_catalog(read_tree(spark, root), root)).collect()
    assert {tuple(row) for row in found} == {
        ("A", "ORCA", "000004", "phone", 2, 1, 5), ("A", "ORCA", "000004", "physio", 1, 0, 7),
        ("A", "PINE", "P 1+é%20", "phone", 1, 0, 4), ("B", "ORCA", "OR9", "mri", 1, 0, 9)}


def test_selection_is_applied_before_listing(spark, root, monkeypatch):
    """Only folders that can hold selected files are opened."""
    chosen = catalog.select_cohort(catalog.file_catalog(read_tree(spark, root), root), studies=["ORCA"], data_types=["phone", "mri"])
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "ORCA" not in plan.split("BatchScan")[0]
    assert sorted(row.file_name for row in chosen.collect()) == ["2024-01-05 14_00_00.csv", "_index", "x.dcm"]

    visited = []
    children = TreeReader._children
    monkeypatch.setattr(TreeReader, "_children", lambda self, storage, base, names: visited.append("/".join(names)) or children(self, storage, base, names))
    reader = TreeReader(root, 4)
    reader.chosen = {"study": {"ORCA"}, "data_type": {"phone"}}
    parts = reader.partitions()
    found = [path for part in parts for batch in reader.read(part) for path in batch.column("path").to_pylist()]
    assert {os.path.basename(path) for path in found} == {"2024-01-05 14_00_00.csv", "_index"}
    assert not [folder for folder in visited if "PINE" in folder or "physio" in folder or "mri" in folder]
    assert isinstance(parts[0], Folders)
