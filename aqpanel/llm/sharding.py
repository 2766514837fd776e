"""Placing documents on shards through a permutation-filled lookup table."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def _prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n ** 0.5) + 1))


def lookup_table(shards: Mapping[str, int], slots: int = SLOTS) -> list[str]:
    """The shard of each slot.

    shards: name -> weight, a positive whole number. Every shard has an order of preference over
    all slots, start + k * step; as the number of slots is prime, it reaches each one. Shards take
    turns, as many times a round as their weight, and claim their most preferred free slot.
    So shares follow the weights closely, and adding or removing a shard moves few other slots.
    """
    if not _prime(slots):
        raise ValueError(f"the number of slots must be prime: {slots}")
    if not shards or min(shards.values()) < 1 or sum(shards.values()) > slots:
        raise ValueError("shards need weights of 1 or more, and no more of them than slots")
    owner: list[str | None] = [None] * slots
    turns = []
    for name in sorted(shards):
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        start, step = int.from_bytes(digest[:8], "little") % slots, int.from_bytes(digest[8:], "little") % (slots - 1) + 1
        turns.append([name, shards[name], start, step])
    free = slots
    while free:
        for turn in turns:
            name, weight, at, step = turn
            for _ in range(min(weight, free)):
                while owner[at] is not None:
                    at = (at + step) % slots
                owner[at], free = name, free - 1
            turn[2] = at
    return owner


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def place(docs: DataFrame, shards: Mapping[str, int], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """The shard of every row by its key: all columns of `docs`, then slot and shard.

    Equal keys share a shard, and so do all rows whose key is null. Columns of `docs` that are named
    slot or shard are replaced. The table has a fixed number of slots and is part of the plan as one
    array, so a row's placement is a hash and an array access, without a join or a shuffle.
    """
    names = sorted(shards)
    number = {name: i for i, name in enumerate(names)}
    table = np.array([number[x] for x in lookup_table(shards, slots)]).tolist()
    shard = F.element_at(F.lit(names), F.element_at(F.lit(table), F.col("slot") + 1) + 1)
    return docs.withColumn("slot", slot_of(F.col(key), slots)).withColumn("shard", shard)
