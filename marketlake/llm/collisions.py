"""Find items that share a key, for skewed data in which nearly all keys are unique and a few are very frequent.

Each text has dozens of keys, and shuffling one row per key costs more than all the hashing. Instead, keys are
hash-partitioned into buckets of bounded size (the ``slot`` column), and a task emits one packed binary value per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from marketlake.session import stage, get_task_slots

PACKED_SCHEMA = "slot bigint, entries binary"

_KEYS_PER_BUCKET = 2**16
# The number of keys a task processes per batch, and the maximum entries per key that a batch sends to the key's bucket.
_KEYS_PER_PACK, _MOST_HOLDERS = 2**18, 4


def pack_entries(entries: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize the entries into one ``PACKED_SCHEMA`` row per non-empty bucket."""
    order = np.argsort(bucket_ids)
    unique_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    payloads = [chunk.tobytes() for chunk in np.split(entries.take(order), starts)[1:]]
    return pa.record_batch(
        {
            "slot": unique_buckets.astype(np.int64),
            "entries": pa.array(payloads, pa.binary()),
        }
    )


def unpack(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize all entries in a bucket."""
    return np.frombuffer(b"".join(bucket["entries"].to_pylist()), dtype)


def find_key_collisions(sketches_df: DataFrame) -> DataFrame:
    """For items ``(id, keys)``, return ``(id, first)`` per key shared with a smaller id; ``first`` is the smallest.

    An id is an integer or a struct of integers. To avoid skew, each batch sends only the smallest id of a hot key to
    the key's bucket, as its representative. The others are spread over overflow buckets and get their representative's
    result through a join. ``sketches_df`` must be read directly from files, so that a retried task builds the same
    batches.
    """
    id_type = sketches_df.schema["id"].dataType
    n_keys = sketches_df.agg(F.sum(F.size("keys"))).first()[0] or 0
    n_slots = max(get_task_slots(sketches_df.sparkSession), n_keys // _KEYS_PER_BUCKET)
    packed_df = sketches_df.select("id", "keys").mapInArrow(
        partial(_partition_entries, n_slots=n_slots), PACKED_SCHEMA
    )
    schema = "aside boolean, key bigint, id {0}, first {0}".format(
        id_type.simpleString()
    )
    arrow_type = to_arrow_type(id_type)
    collisions_df = stage(
        packed_df.groupBy("slot").applyInArrow(
            lambda bucket: _resolve_bucket_collisions(bucket, arrow_type), schema
        )
    )
    direct_df = collisions_df.where("NOT aside")
    overflow_df = collisions_df.where("aside").selectExpr(
        "key", "id AS follower", "first AS id"
    )
    resolved_df = overflow_df.join(direct_df, ["key", "id"], "left").selectExpr(
        "follower", "coalesce(first, id)"
    )
    return direct_df.select("id", "first").union(resolved_df)


def _build_entry_dtype(id_type: pa.DataType) -> np.dtype:
    fields = id_type if pa.types.is_struct(id_type) else [pa.field("id", id_type)]
    return np.dtype(
        [
            ("key", np.int64),
            *((field.name, field.type.to_pandas_dtype()) for field in fields),
        ]
    )


def _iter_key_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Explode items into ``(key, id)`` entries, yielded in batches of about ``_KEYS_PER_PACK``."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        ids = batch["id"].take(batch["keys"].value_parent_indices())
        columns = [
            batch["keys"].flatten(),
            *(ids.flatten() if pa.types.is_struct(ids.type) else [ids]),
        ]
        buffer.append(
            np.rec.fromarrays(
                [column.to_numpy() for column in columns], _build_entry_dtype(ids.type)
            )
        )
        if sum(map(len, buffer)) >= _KEYS_PER_PACK:
            yield np.concatenate(buffer)
            buffer = []
    if sum(map(len, buffer)):
        yield np.concatenate(buffer)


def _sort_and_flag_first(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries sorted by key and id, and a mask of the first entry for each key."""
    sorted_entries = entries.take(
        np.lexsort([entries[name] for name in reversed(entries.dtype.names)])
    )
    is_first = np.ones(len(sorted_entries), bool)
    is_first[1:] = sorted_entries["key"][1:] != sorted_entries["key"][:-1]
    return sorted_entries, is_first


def _partition_entries(
    batches: Iterator[pa.RecordBatch], n_slots: int
) -> Iterator[pa.RecordBatch]:
    for entries in _iter_key_entries(batches):
        key_codes, _ = pd.factorize(entries["key"])
        is_hot = (np.bincount(key_codes) > _MOST_HOLDERS)[key_codes]
        hot_entries, is_representative = _sort_and_flag_first(entries.compress(is_hot))
        direct_entries = np.concatenate(
            [entries.compress(~is_hot), hot_entries[is_representative]]
        )
        yield pack_entries(direct_entries, direct_entries["key"] % n_slots)
        representative_hashes = pd.util.hash_pandas_object(
            pd.DataFrame(hot_entries[is_representative]), index=False
        ).to_numpy()
        yield pack_entries(
            hot_entries,
            -1
            - (representative_hashes % n_slots).astype(np.int64)[
                is_representative.cumsum() - 1
            ],
        )


def _resolve_bucket_collisions(bucket: pa.Table, id_type: pa.DataType) -> pa.Table:
    def extract_ids(records: np.ndarray) -> pa.Array:
        fields = [
            pa.array(np.ascontiguousarray(records[name]))
            for name in records.dtype.names[1:]
        ]
        return (
            pa.StructArray.from_arrays(fields, fields=list(id_type))
            if pa.types.is_struct(id_type)
            else fields[0]
        )

    entries = unpack(bucket, _build_entry_dtype(id_type))
    colliding, is_first = _sort_and_flag_first(
        entries.compress(pd.Series(entries["key"]).duplicated(keep=False))
    )
    duplicates = colliding[~is_first]
    first_entries = colliding[is_first].take(is_first.cumsum()[~is_first] - 1)
    is_overflow = np.full(len(duplicates), bucket["slot"][0].as_py() < 0)
    return pa.table(
        {
            "aside": is_overflow,
            "key": duplicates["key"].copy(),
            "id": extract_ids(duplicates),
            "first": extract_ids(first_entries),
        }
    )
