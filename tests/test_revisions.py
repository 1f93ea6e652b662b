"""New objects brought up to date with revised workbooks, against the row-by-row model."""

import re

import pytest

from labsheet import catalog
from sequential_model import is_empty


def last_revisions(m):
    """For each created job, its last valid revision by a walk over the jobs in order."""
    m.classify()
    reg = m.registry
    direct, coded = set(reg["perm_id"]) | set(reg["path"]), set(zip(reg["collection"], reg["code"]))
    place = {key: i for i, key in enumerate(m.order)}
    made_at = {}
    for (coll, code), key in m.creators.items():
        made_at[coll, code] = made_at[None, f"{coll}/{code}"] = place[key]

    def valid(key, coll):
        for role in ("resin_id", "substrate_id"):
            v = m.parsed[key][role]
            if is_empty(v) or not (v in direct or (coll, v) in coded or made_at.get((coll, v), len(place)) < place[key]
                                   or made_at.get((None, v), len(place)) < place[key]):
                return False
        return True

    def stem(file_id):
        return re.sub(r"(_r\d+)*$", "", m.source(file_id).removesuffix(".xlsx"))

    out = {}
    for key in m.order:
        coll = m.collection(key[0])
        first = m.creators.get((coll, m.parsed[key]["code"]))
        if first and place[first] < place[key] and first[0] != key[0] and stem(first[0]) == stem(key[0]) and valid(key, coll):
            out[first] = key
    return out


def test_no_revisions(spark, small_dir):
    assert catalog.apply_revisions(spark, small_dir).columns == ["path", "by_file", "by_row", "properties", "parents", "changed"]
