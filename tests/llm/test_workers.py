"""Test object caching across tasks in a Python worker."""

import weakref

import pyarrow as pa

from storepulse.llm.workers import map_partitions, get_worker_cached


class SelfReferencingResource:
    """Resource with a reference cycle, like the one between a codec and its caches."""

    def __init__(self):
        self.itself = self


def test_cached_object_is_retained_until_a_task_does_not_use_the_cache(
    spark, monkeypatch
):
    df = spark.range(1)
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, task, ddl: task)

    def run_task_locally(uses_cache):
        task = map_partitions(df, lambda _: [{"id": [1]}], "id long", uses_cache)
        assert len(list(task(iter([pa.record_batch({"id": [0]})])))) == 1

    cached_ref = weakref.ref(get_worker_cached(SelfReferencingResource))
    run_task_locally(uses_cache=True)
    assert cached_ref() is not None
    run_task_locally(uses_cache=False)
    assert cached_ref() is None
