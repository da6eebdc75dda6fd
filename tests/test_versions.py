"""Stored versions of the bars and their removal; streamed requests that come again after a restart."""

import os

import pandas as pd
import pytest

from tideline.operators import bars
from tideline.plans import maintenance_jobs as mj
from tideline.plans.bar_store import BarStore
from tideline.session import run_dir
from tideline.sources.tables import read_fetched_bars


def test_removal_is_finished_after_a_stop(spark, data_dir, monkeypatch):
    raw = read_fetched_bars(spark, os.path.join(data_dir, "sf0.001"))
    store = BarStore(spark, run_dir(spark, "test_expiry"), buckets=4)
    for batch in mj.landing_batches(raw, 5):
        store.merge(batch)
    newest = {v: store.read(version=v).count() for v in store.versions()[-2:]}
    remove, calls = BarStore._remove, []

    def stop_soon(self, folder):
        calls.append(folder)
        if len(calls) == 4:
            raise KeyboardInterrupt
        remove(self, folder)

    monkeypatch.setattr(BarStore, "_remove", stop_soon)
    with pytest.raises(KeyboardInterrupt):
        store.expire(keep=2)
    monkeypatch.undo()
    store.expire(keep=2)
    assert {v: store.read(version=v).count() for v in store.versions()} == newest
    place, fs = store._file_system(f"{store.path}/data")
    stored = {f"{store.path}/data/{d.getPath().getName()}/{b.getPath().getName()}" for d in fs.listStatus(place)
              for b in fs.listStatus(d.getPath()) if b.isDirectory()}
    assert stored == {f for v in newest for f in store.folders(v).values()}
