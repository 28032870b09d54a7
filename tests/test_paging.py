"""Paged lists: every page lands once, over failures, a stopped run and a later one."""

from __future__ import annotations

import json
import os
from collections import Counter

from vitrine.sources.paging import PagedList


class Pages:
    """Made-up service with ``last`` pages of two entries, some of which fail at first. Each request is
    noted in a file of its own."""

    def __init__(self, folder, last, broken=()):
        self.folder, self.last, self.broken = folder, last, broken

    def __call__(self, tenant, kind, key, payload=None):
        page, asked = int(key), len([n for n in os.listdir(self.folder) if n.startswith(f"{tenant}-{key}-")])
        open(f"{self.folder}/{tenant}-{key}-{asked}", "w").close()
        if page in self.broken:
            return 200, "<html>"
        if asked < page % 3:
            raise TimeoutError("no reply")
        return 200, json.dumps({"data": [{"number": 2 * page}, {"number": 2 * page + 1}] if page <= self.last else []})


def test_all_pages_land_once(spark, scratch):
    os.makedirs(f"{scratch}/calls")
    pages = PagedList(spark, f"{scratch}/landed", "list", ["a", "b"])
    missing = pages.fetch(Pages(f"{scratch}/calls", 40, broken=(7, 41)), attempts=3, partitions=2)
    assert sorted((r.tenant, r.page) for r in missing.collect()) == [("a", 7), ("a", 41), ("b", 7), ("b", 41)]
    asked = Counter(n.rsplit("-", 1)[0] for n in os.listdir(f"{scratch}/calls"))
    assert pages.fetch(Pages(f"{scratch}/calls", 40), partitions=2).count() == 0 and pages.ended()
    again = Counter(n.rsplit("-", 1)[0] for n in os.listdir(f"{scratch}/calls")) - asked
    assert set(again) == {"a-7", "a-41", "b-7", "b-41"}               # landed pages are never asked for again
    got = {(r.tenant, r.page): (r.run, r.requests, len(json.loads(r.body)["data"])) for r in pages.pages().collect()}
    assert all(got[t, p] == ((2, 4, 2) if p == 7 else (1, p % 3 + 1, 2)) for t in "ab" for p in range(1, 41))
    assert got["a", 41] == (2, 4, 0)
    assert pages.fetch(Pages(f"{scratch}/calls", 40)).count() == 0
    assert sum(Counter(n.rsplit("-", 1)[0] for n in os.listdir(f"{scratch}/calls")).values()) == sum((asked + again).values())


def test_a_service_that_is_down_ends_the_run(spark, scratch):
    os.makedirs(f"{scratch}/calls")
    pages = PagedList(spark, f"{scratch}/landed", "list", ["a"])
    down = Pages(f"{scratch}/calls", 5, broken=range(1, 1000))
    assert pages.fetch(down, attempts=1, partitions=1).count() == 16 and not pages.ended()
    assert pages.fetch(Pages(f"{scratch}/calls", 5), partitions=1).count() == 0 and pages.ended()
