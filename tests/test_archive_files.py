"""Listing and hashing members of zip and tar files the test builds."""

from __future__ import annotations

import hashlib
import io
import os
import tarfile
import zipfile

from dupewise.sources.archive_files import hash_members, list_archive_members


def _build(root):
    inner = io.BytesIO()
    with zipfile.ZipFile(inner, "w") as z:
        z.writestr("deep.txt", b"deep")
    with zipfile.ZipFile(os.path.join(root, "pack.zip"), "w") as z:
        z.writestr(zipfile.ZipInfo("disc1/"), b"")
        z.writestr(zipfile.ZipInfo("disc1/stored.wav"), b"s" * 100, compress_type=zipfile.ZIP_STORED)
        z.writestr(zipfile.ZipInfo("disc1/packed.WAV"), b"p" * 1000, compress_type=zipfile.ZIP_DEFLATED)
        z.writestr("inner.zip", inner.getvalue())
    for name, mode in (("pack.tar", "w"), ("pack.tgz", "w:gz")):
        with tarfile.open(os.path.join(root, name), mode) as t:
            data = b"tar member"
            info = tarfile.TarInfo("a/b.mp3")
            info.size = len(data)
            t.addfile(info, io.BytesIO(data))
    with zipfile.ZipFile(os.path.join(root, "empty.zip"), "w"):
        pass
    with open(os.path.join(root, "broken.zip"), "wb") as fh:
        fh.write(b"PK\x03\x04 not really a zip")


def test_members_listed_without_recursion(spark, scratch):
    _build(scratch)
    paths = [os.path.join(scratch, n) for n in ("pack.zip", "pack.tar", "pack.tgz", "empty.zip", "broken.zip")]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    rows = list_archive_members(df).collect()
    by = {(os.path.basename(r["archive_path"]), r["member_path"]): r for r in rows}
    assert by[("pack.zip", "disc1")]["is_dir"] == 1
    assert by[("pack.zip", "disc1/stored.wav")]["method"] == "Store"
    assert by[("pack.zip", "disc1/packed.WAV")]["method"] == "Deflate"
    assert by[("pack.zip", "disc1/packed.WAV")]["member_size"] == 1000
    assert by[("pack.zip", "disc1/packed.WAV")]["member_ext"] == "wav"
    assert ("pack.zip", "deep.txt") not in by and ("pack.zip", "inner.zip") in by
    assert by[("pack.tar", "a/b.mp3")]["member_size"] == 10 and ("pack.tgz", "a/b.mp3") in by
    assert not any(k[0] == "empty.zip" for k in by)
    errors = [r for r in rows if r["error"] is not None]
    assert [os.path.basename(r["archive_path"]) for r in errors] == ["broken.zip"]


def test_member_hashes(spark, scratch):
    _build(scratch)
    df = spark.createDataFrame([(os.path.join(scratch, "pack.zip"),), (os.path.join(scratch, "pack.tgz"),)],
                               "path string")
    got = {(os.path.basename(r["archive_path"]), r["member_path"]): r["hash_value"]
           for r in hash_members(df).collect()}
    assert got[("pack.zip", "disc1/packed.WAV")] == hashlib.md5(b"p" * 1000).hexdigest()
    assert got[("pack.tgz", "a/b.mp3")] == hashlib.md5(b"tar member").hexdigest()
    assert ("pack.zip", "disc1/") not in got
