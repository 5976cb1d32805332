"""Gazetteer and lookup files written here."""

from __future__ import annotations

import hashlib
import os

import pytest

from larkspur.operators.geography import GazetteerError, county_reference
from larkspur.plans.geography import load_county_reference_file
from larkspur.sources import store
from larkspur.sources.reference_files import read_gazetteer_file, read_lookup_file

COUNTS = {"CA": 58, "FL": 67, "IL": 102, "NY": 62, "TX": 254}
FIPS = {"CA": 6, "FL": 12, "IL": 17, "NY": 36, "TX": 48}


def write_gazetteer(path, counts=COUNTS, extra=()):
    # Made-up county names and coordinates in the census gazetteer layout.
    lines = ["﻿USPS|GEOID|ANSICODE|NAME|ALAND|INTPTLAT|INTPTLONG                 "]
    for st, n in counts.items():
        for i in range(n):
            lines.append(f"{st}|{FIPS[st]:02d}{2 * i + 1:03d}|0|County {i}|1|3{i % 9}.5|-9{i % 9}.25    ")
    lines.extend(extra)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_gazetteer_file_is_verified_and_checksummed(spark, tmp_path):
    path = os.path.join(str(tmp_path), "gaz.txt")
    write_gazetteer(path, extra=["GA|13001|0|Other|1|31.0|-82.0"])
    root = os.path.join(str(tmp_path), "ref")
    load_county_reference_file(spark, path, root)
    ref = store.read_current(spark, root, "ref_county")
    assert ref.count() == 543 and ref.filter("state = 'GA'").count() == 0
    r = ref.filter("county_fips = '06001'").first()
    assert (r.name, r.latitude, r.longitude) == ("County 0", 30.5, -90.25)
    want = hashlib.sha256(open(path, "rb").read()).hexdigest()
    assert store.read_current(spark, root, "ref_county_source").first().source_sha256 == want


def test_gazetteer_count_or_code_problems_fail(spark, tmp_path):
    path = os.path.join(str(tmp_path), "gaz.txt")
    write_gazetteer(path, counts={**COUNTS, "NY": 61})
    with pytest.raises(GazetteerError):
        county_reference(read_gazetteer_file(spark, path))
    write_gazetteer(path, extra=["CA|6999|0|Bad|1|1|1"])
    with pytest.raises(GazetteerError):
        county_reference(read_gazetteer_file(spark, path))


def test_lookup_file_fallbacks(spark, tmp_path):
    a = os.path.join(str(tmp_path), "loan_type.csv")
    with open(a, "w") as fh:
        fh.write("code,description\n 1 , Conventional \n2,FHA insured\n")
    b = os.path.join(str(tmp_path), "sex.csv")
    with open(b, "w") as fh:
        fh.write("value,meaning,extra\n1,Male,x\n")
    assert sorted(tuple(r) for r in read_lookup_file(spark, a, "loan_type").collect()) == [
        ("loan_type", "1", "Conventional"), ("loan_type", "2", "FHA insured")]
    assert [tuple(r) for r in read_lookup_file(spark, b, "sex").collect()] == [("sex", "1", "Male")]
    assert read_lookup_file(spark, os.path.join(str(tmp_path), "none.csv"), "race").count() == 0
