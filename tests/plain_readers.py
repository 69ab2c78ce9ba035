"""Straightforward single-file readers used as a brute-force check of the Spark readers.

They walk each file line by line in plain Python and follow the written
rules directly; they share no code with the library.
"""

from __future__ import annotations

import calendar
import gzip
import re


def _epoch(y, mo, d, h, mi, s):
    try:
        y, mo, d, h, mi = int(y), int(mo), int(d), int(h), int(mi)
        sec = int(float(s))
    except (TypeError, ValueError):
        return None
    if not (1 <= mo <= 12) or not (1 <= d <= calendar.monthrange(y, mo)[1]):
        return None
    if not (0 <= h < 24 and 0 <= mi < 60 and 0 <= sec < 60):
        return None
    return calendar.timegm((y, mo, d, h, mi, sec, 0, 0, 0))


def _year2(yy):
    y = int(yy)
    return y + 1900 if y >= 80 else y + 2000


def lines_of(content: bytes) -> list[str]:
    text = content.decode("latin-1")
    return [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]


def decompress(name: str, content: bytes):
    if name.endswith(".Z"):
        try:
            return name[:-2], gzip.decompress(content)
        except Exception:
            return name[:-2], None
    return name, content


def kind(first: str):
    label = first[60:80]
    if label.startswith("RINEX VERSION / TYPE"):
        return {"O": "obs", "N": "nav", "G": "nav", "H": "nav", "C": "clk"}.get(first[20:21])
    if label.startswith("IONEX VERSION / TYPE"):
        return "ionex"
    if re.match(r"#[A-Za-z][PV]", first):
        return "sp3"
    return None


def header_end(lines):
    for i, ln in enumerate(lines, 1):
        if ln[60:73] == "END OF HEADER":
            return i
    return None


def obs(lines):
    out = []
    end = header_end(lines)
    if end is None:
        return out
    for i in range(end, len(lines)):
        ln = lines[i]
        m2 = re.match(r" (..) (..) (..) (..) (..)(...\.\d{7})  (\d)", ln)
        m3 = re.match(r"> ?(\d{4}) +(\d+) +(\d+) +(\d+) +(\d+) +(\d+\.\d+) +(\d)", ln)
        if m2 and all(re.fullmatch(r"[ \d]\d", g) for g in m2.groups()[:5]) \
                and re.fullmatch(r"[ \d]{2}\d\.\d{7}", m2.group(6)):
            y, mo, d, h, mi, s, f = m2.groups()
            y = _year2(y)
        elif m3:
            y, mo, d, h, mi, s, f = m3.groups()
        else:
            continue
        if f in "2345":
            continue
        e = _epoch(y, mo, d, h, mi, s)
        if e is not None:
            out.append((i + 1, e))
    return out


def _field(line, v3, k):
    start = (4 if v3 else 3) + 19 * (k - 1)
    raw = line[start:start + 19].replace("D", "E").replace("d", "E").strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", raw):
        return None
    return float(raw)


def nav(lines):
    out = []
    end = header_end(lines)
    if end is None:
        return out
    first = lines[0]
    try:
        version = float(first[:9])
    except ValueError:
        version = 2.0
    v3, file_kind = version >= 3, first[20:21]
    for i in range(end, len(lines)):
        ln = lines[i]
        if v3:
            m = re.match(r"([A-Z])[ \d]\d +(\d{4}) +(\d+) +(\d+) +(\d+) +(\d+) +(\d+)", ln)
        else:
            m = re.match(r"[ \d]\d +(\d+) +(\d+) +(\d+) +(\d+) +(\d+) +(\d+\.\d*)", ln)
        if not m:
            continue
        if v3:
            system = m.group(1)
            y, mo, d, h, mi, s = m.groups()[1:]
            klass = {"R": "glonass", "S": "sbas"}.get(system, "other")
        else:
            y, mo, d, h, mi, s = m.groups()
            y = _year2(y)
            klass = {"G": "glonass", "H": "sbas"}.get(file_kind, "other")
        if klass == "other":
            if i + 5 >= len(lines):
                continue
            toe, week = _field(lines[i + 3], v3, 1), _field(lines[i + 5], v3, 3)
            if toe is None or week is None:
                continue
            e = int((315964800 + week * 604800 + toe) // 1)
        else:
            e = _epoch(y, mo, d, h, mi, s)
        if e is not None:
            out.append((i + 1, klass, e))
    return out


def clock(lines):
    end = header_end(lines)
    if end is None:
        return []
    out = []
    for i in range(end, len(lines)):
        m = re.match(r"AS +\S+ +(\d{4}) +(\d+) +(\d+) +(\d+) +(\d+) +(\d+(\.\d*)?)", lines[i])
        if m:
            e = _epoch(*m.groups()[:6])
            if e is not None:
                out.append((i + 1, e))
    return out


def orbit(lines):
    out = []
    for i, ln in enumerate(lines):
        m = re.match(r"\*  (\d{4}) +(\d+) +(\d+) +(\d+) +(\d+) +(\d+(\.\d*)?)", ln)
        if m:
            e = _epoch(*m.groups()[:6])
            if e is not None:
                out.append((i + 1, e))
    return out


def ionex(lines):
    out, inside = [], False
    for i, ln in enumerate(lines):
        label = ln[60:80]
        if label.startswith("START OF TEC MAP"):
            inside = True
        elif label.startswith("END OF TEC MAP"):
            inside = False
        elif label.startswith("EPOCH OF CURRENT MAP") and inside:
            nums = re.findall(r"-?\d+", ln[:36])
            if len(nums) == 6:
                e = _epoch(*nums)
                if e is not None:
                    out.append((i + 1, e))
    return out


READERS = {"obs": obs, "clk": clock, "sp3": orbit, "ionex": ionex}


def records(content: bytes):
    """(reader, records) of one decompressed file; records are (line_no, class, epoch)."""
    lines = lines_of(content)
    k = kind(lines[0] if lines else "")
    if k is None:
        return None, []
    if k == "nav":
        return k, nav(lines)
    return k, [(n, None, e) for n, e in READERS[k](lines)]


def classify_and_span(name: str, content):
    """(type, time_start, time_end) of one decompressed file, or (None, None, None)."""
    if content is None:
        return None, None, None
    reader, recs = records(content)
    if ".sp3" in name or ".SP3" in name:
        hint = "sp3"
    elif ".clk" in name or ".CLK" in name:
        hint = "clk"
    else:
        hint = None
    if not recs or (hint is not None and reader != hint):
        return None, None, None
    if reader == "nav":
        for klass in ("glonass", "sbas", "other"):
            chosen = [r for r in recs if r[1] == klass]
            if chosen:
                recs = chosen
                break
    recs.sort()
    t = {"nav": "rinex"}.get(reader, reader)
    return t, recs[0][2], recs[-1][2]
