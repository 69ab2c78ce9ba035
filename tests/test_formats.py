"""Epoch readers, classification and spans: brute force on stored files, and made-up edge cases.

Every file content in the edge cases is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

import plain_readers as plain
from conftest import tables
from gnssflow.schemas import RAW_FILES
from gnssflow.sources import formats
from gnssflow.sources.raw_files import decompress_files
from gnssflow.sources.tables import read_table

T = 1483228800  # 2017-01-01 00:00:00 UTC


def _lzw_compress(data: bytes) -> bytes:
    """Unix 'compress' (.Z, LZW) encoding of a short input.

    Block mode, 9-bit codes only: the input must add fewer than 255 table
    entries, so the code width never grows.
    """
    table = {bytes([i]): i for i in range(256)}
    next_code = 257  # 256 is the block-mode clear code
    codes, word = [], b""
    for byte in data:
        candidate = word + bytes([byte])
        if candidate in table:
            word = candidate
        else:
            codes.append(table[word])
            table[candidate] = next_code
            next_code += 1
            word = bytes([byte])
    if word:
        codes.append(table[word])
    assert next_code <= 511, "input too long for 9-bit codes"
    out, acc, width = bytearray(b"\x1f\x9d\x90"), 0, 0
    for code in codes:
        acc |= code << width
        width += 9
        while width >= 8:
            out.append(acc & 0xFF)
            acc >>= 8
            width -= 8
    if width:
        out.append(acc & 0xFF)
    return bytes(out)


def _expected(raw_rows):
    out = {}
    for r in raw_rows:
        name, content = plain.decompress(r.path.rsplit("/", 1)[-1], bytes(r.content))
        out[r.path] = (name, content)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_spark_readers_match_plain_readers(spark, scale):
    raw = read_table(spark, tables(scale), "raw_files")
    files = _expected(raw.collect())
    texts = formats.as_text(decompress_files(raw))
    got = {}
    for reader, fn in (("obs", formats.obs_epochs), ("clk", formats.clock_epochs),
                       ("sp3", formats.orbit_epochs), ("ionex", formats.ionex_epochs)):
        for r in fn(texts).collect():
            got.setdefault(r.path, (reader, []))[1].append((r.line_no, None, r.epoch))
    for r in formats.nav_epochs(texts).collect():
        got.setdefault(r.path, ("nav", []))[1].append((r.line_no, r.record_class, r.epoch))
    for path, (name, content) in files.items():
        reader, recs = plain.records(content) if content is not None else (None, [])
        if recs:
            assert got[path][0] == reader, path
            assert sorted(got[path][1]) == sorted(recs), path
        else:
            assert path not in got, path


def _obs_v2(epochs, flags=None, crlf=False):
    head = [
        "     2.11           OBSERVATION DATA    M (MIXED)           RINEX VERSION / TYPE",
        "made up             test                20170101 000000 UTC PGM / RUN BY / DATE",
        "     2    C1    L1                                          # / TYPES OF OBSERV",
        "                                                            END OF HEADER",
    ]
    body = []
    for k, e in enumerate(epochs):
        t = dt.datetime.fromtimestamp(e, dt.timezone.utc)
        flag = (flags or {}).get(k, 0)
        body.append(f" {t.year % 100:02d} {t.month:2d} {t.day:2d} {t.hour:2d} {t.minute:2d}"
                    f"{t.second:11.7f}  {flag}  2G01G02")
        body.append("  20000000.000   100000000.000  ")
        body.append("  21000000.000   110000000.000  ")
    sep = "\r\n" if crlf else "\n"
    return (sep.join(head + body) + sep).encode()


def _obs_v3(epochs, flags=None):
    head = [
        "     3.04           OBSERVATION DATA    M (MIXED)           RINEX VERSION / TYPE",
        "                                                            END OF HEADER",
    ]
    body = []
    for k, e in enumerate(epochs):
        t = dt.datetime.fromtimestamp(e, dt.timezone.utc)
        flag = (flags or {}).get(k, 0)
        body.append(f"> {t.year:4d} {t.month:02d} {t.day:02d} {t.hour:02d} {t.minute:02d}"
                    f"{t.second:11.7f}  {flag}  1")
        body.append("G01  20000000.000   100000000.000")
    return ("\n".join(head + body) + "\n").encode()


def _clock(epochs):
    head = ["     3.00           C                   M                   RINEX VERSION / TYPE",
            "                                                            END OF HEADER"]
    body = []
    for e in epochs:
        t = dt.datetime.fromtimestamp(e, dt.timezone.utc)
        body.append(f"AS G01  {t.year:4d} {t.month:02d} {t.day:02d} {t.hour:02d} {t.minute:02d}"
                    f" {t.second:9.6f}  2   -3.590256901637E-04  6.654873769732E-11")
        body.append(f"AR ABCD {t.year:4d} {t.month:02d} {t.day:02d} {t.hour:02d} {t.minute:02d}"
                    f" {t.second:9.6f}  1   1.0E-09")
    return ("\n".join(head + body) + "\n").encode()


def _nav_mixed_v3():
    lines = ["     3.04           N: GNSS NAV DATA    M: MIXED            RINEX VERSION / TYPE",
             "                                                            END OF HEADER"]
    # A GPS record (8 lines): toe 3600 s into week 1930.
    lines.append("G01 2017 01 01 01 00 00 1.000000000000D-05 0.000000000000D+00 0.000000000000D+00")
    lines.append("     1.0D+00 1.0D+00 1.0D+00 1.0D+00".ljust(80))
    lines.append("     1.000000000000D+00 1.000000000000D+00 1.000000000000D+00 1.000000000000D+00")
    lines.append("     3.600000000000D+03 1.000000000000D+00 1.000000000000D+00 1.000000000000D+00")
    lines.append("     1.000000000000D+00 1.000000000000D+00 1.000000000000D+00 1.000000000000D+00")
    lines.append("     1.000000000000D+00 1.000000000000D+00 1.930000000000D+03 1.000000000000D+00")
    lines.append("     1.000000000000D+00 1.000000000000D+00 1.000000000000D+00 1.000000000000D+00")
    lines.append("     1.000000000000D+00 1.000000000000D+00 1.000000000000D+00 1.000000000000D+00")
    for minute in (15, 45):
        lines.append(f"R05 2017 01 01 00 {minute:02d} 00 1.000000000000D+03 1.000000000000D+03 "
                     "1.000000000000D+03")
        for _ in range(3):
            lines.append("     1.000000000000D+00 1.000000000000D+00 1.000000000000D+00 "
                         "1.000000000000D+00")
    return ("\n".join(lines) + "\n").encode()


def _ionex():
    lines = ["     1.0            IONOSPHERE MAPS     GPS                 IONEX VERSION / TYPE",
             "                                                            END OF HEADER"]
    for k, hour in enumerate((0, 2)):
        lines += [f"{k + 1:6d}".ljust(60) + "START OF TEC MAP",
                  f"  2017     1     1 {hour:5d}     0     0".ljust(60) + "EPOCH OF CURRENT MAP",
                  "   23  339  128",
                  f"{k + 1:6d}".ljust(60) + "END OF TEC MAP"]
    lines += ["     1".ljust(60) + "START OF RMS MAP",
              "  2017     1     1     5     0     0".ljust(60) + "EPOCH OF CURRENT MAP",
              "     1".ljust(60) + "END OF RMS MAP"]
    return ("\n".join(lines) + "\n").encode()


def _sp3(epochs):
    lines = ["#cP2017  1  1  0  0  0.00000000      96 ORBIT ITRF HLM  TST", "/* made up orbit"]
    for e in epochs:
        t = dt.datetime.fromtimestamp(e, dt.timezone.utc)
        lines.append(f"*  {t.year:4d} {t.month:2d} {t.day:2d} {t.hour:2d} {t.minute:2d}"
                     f" {t.second:11.8f}")
        lines.append("PG01  16279.275715  20795.599401  -9080.627997     19.055202")
    lines.append("EOF")
    return ("\n".join(lines) + "\n").encode()


def test_decompress_gzip_lzw_and_plain_bytes(spark):
    mod = dt.datetime(2017, 1, 5, tzinfo=dt.timezone.utc)
    text = (b"     2.11           OBSERVATION DATA    G (GPS)             RINEX VERSION / TYPE\n"
            b"                                                            END OF HEADER\n")
    files = {
        "/in/lzw.17o.Z": _lzw_compress(text),
        "/in/lzw_empty.17o.Z": _lzw_compress(b""),
        "/in/gz.17o.Z": gzip.compress(text),
        "/in/plain.17o": text,
        "/in/plain.Z.txt": b".Z only in the middle",
        "/in/broken.17o.Z": b"\x1f\x9dnot lzw",
        "/in/null.17o.Z": None,
    }
    raw = spark.createDataFrame(
        [(p, mod, len(c) if c is not None else None, c) for p, c in files.items()], RAW_FILES)
    got = {r.path: r for r in decompress_files(raw).collect()}
    assert len(got) == len(files)

    def row(path):
        r = got[path]
        return r.name, (bytes(r.content) if r.content is not None else None), r.length, r.ok

    assert row("/in/lzw.17o.Z") == ("lzw.17o", text, len(text), True)
    assert row("/in/lzw_empty.17o.Z") == ("lzw_empty.17o", b"", 0, True)
    assert row("/in/gz.17o.Z") == ("gz.17o", text, len(text), True)
    assert row("/in/plain.17o") == ("plain.17o", text, len(text), True)
    assert row("/in/plain.Z.txt") == ("plain.Z.txt", b".Z only in the middle", 21, True)
    assert row("/in/broken.17o.Z") == ("broken.17o", None, None, False)
    assert row("/in/null.17o.Z") == ("null.17o", None, None, False)
