"""A plain-Python reading of landed reports, used to check the Spark loaders.

Written independently of the library from the rules each layout follows; it
reads the tables with DuckDB and parses files one by one on the test machine.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re
import zipfile
import xml.etree.ElementTree as ET

import duckdb

READ = ["demand", "nuclear", "fossil", "hydro", "geothermal", "biomass", "solar_output", "solar_throttling",
        "wind_output", "wind_throttling", "pumped_storage", "interconnectors"]
OUT = READ + ["total_supply"]


def tables(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    files = con.execute(
        f"SELECT file_id, utility, path, fetched_at, content FROM read_parquet('{root}/landed_files.parquet')"
    ).fetchall()
    areas = dict(con.execute(f"SELECT utility, layout FROM read_parquet('{root}/grid_areas.parquet')").fetchall())
    return files, areas


def current(files):
    best = {}
    for fid, util, path, fetched, content in files:
        k = (fetched, fid)
        if path not in best or k > best[path][0]:
            best[path] = (k, (fid, util, path, fetched, content))
    return [v[1] for v in best.values()]


def lines_of(content: bytes):
    text = content.decode("cp932")
    parts = re.split(r"\r?\n", text)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    out = []
    for p in parts:
        out.append([""] if p == "" else next(csv.reader(io.StringIO(p))))
    return out


def num(s):
    if s is None:
        return None
    s = s.replace(",", "")
    try:
        v = float(s)
    except ValueError:
        return None
    return None if math.isnan(v) else v


def stamp(day: dt.date | None, time_text: str | None):
    if day is None or time_text is None:
        return None
    m = re.fullmatch(r"\s*(\d{1,2}):(\d{2})\s*", time_text)
    if not m:
        return None
    try:
        return dt.datetime(day.year, day.month, day.day, int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def ymd(s, sep="/"):
    if not s:
        return None
    m = re.fullmatch(r"(\d{4})" + sep + r"(\d{1,2})" + sep + r"(\d{1,2})", s.strip())
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def cell(cells, i):
    return cells[i] if i is not None and 0 <= i < len(cells) else None


def header_index(header, names):
    """names: list of (text, column); repeated texts take successive occurrences."""
    idx, used = {}, {}
    for text, column in names:
        k = used.get(text, 0)
        hits = [i for i, h in enumerate(header) if h == text]
        idx[column] = hits[k] if k < len(hits) else None
        used[text] = k + 1
    return idx


def row(util, path, when, vals):
    return dict(utility=util, path=path, datetime=when, **{c: vals.get(c) for c in OUT})


def twocol(util, path, lines, names, skip, strict=False):
    idx = header_index(lines[skip], names)
    out, bad = [], False
    for cells in lines[skip + 1:]:
        if not strict and all(c == "" for c in cells):
            continue
        raw = {c: cell(cells, idx.get(c)) for c in READ}
        if strict and any(v is None or not re.fullmatch(r"[+-]?\d+", v) for v in raw.values()):
            bad = True
        vals = {}
        for c in READ:
            v = raw[c]
            if c in ("solar_throttling", "wind_throttling") and v == "－":
                v = "0"
            vals[c] = num(v)
        out.append(row(util, path, stamp(ymd(cell(cells, idx["date"])), cell(cells, idx["time"])), vals))
    return out, bad


ASCII = [("DATE", "date"), ("TIME", "time"), ("需要", "demand"), ("原子力", "nuclear"), ("火力", "fossil"),
         ("水力", "hydro"), ("地熱", "geothermal"), ("バイオマス", "biomass"), ("太陽光(実績)", "solar_output"),
         ("太陽光(抑制量)", "solar_throttling"), ("風力(実績)", "wind_output"), ("風力(抑制量)", "wind_throttling"),
         ("揚水", "pumped_storage"), ("連系線潮流", "interconnectors")]
STRICT = [("DATE", "date"), ("TIME", "time"), ("エリア需要", "demand"), ("原子力", "nuclear"), ("火力", "fossil"),
          ("水力", "hydro"), ("地熱", "geothermal"), ("バイオマス", "biomass"), ("太陽光（実績）", "solar_output"),
          ("太陽光（出力制御量）", "solar_throttling"), ("風力（実績）", "wind_output"),
          ("風力（出力制御量）", "wind_throttling"), ("揚水", "pumped_storage"), ("連系線", "interconnectors")]
DAYFILL = [("月日", "date"), ("時刻", "time"), ("エリア需要", "demand"), ("原子力", "nuclear"), ("火力", "fossil"),
           ("水力", "hydro"), ("地熱", "geothermal"), ("バイオマス", "biomass"), ("太陽光実績", "solar_output"),
           ("太陽光抑制量", "solar_throttling"), ("風力実績", "wind_output"), ("風力抑制量", "wind_throttling"),
           ("揚水", "pumped_storage"), ("連系線", "interconnectors"), ("供給力合計", "total_supply")]
ZONED = [("DATE_TIME", "datetime")] + [(t + "〔MWh〕", c) for t, c in [
    ("エリア需要", "demand"), ("原子力", "nuclear"), ("火力", "fossil"), ("水力", "hydro"), ("地熱", "geothermal"),
    ("バイオマス", "biomass"), ("実績", "solar_output"), ("抑制量", "solar_throttling"), ("実績", "wind_output"),
    ("抑制量", "wind_throttling"), ("揚水", "pumped_storage"), ("連系線", "interconnectors")]]
REORDERED = [("DATE_TIME", "datetime")] + [(t + "〔MWh〕", c) for t, c in [
    ("エリア需要", "demand"), ("原子力", "nuclear"), ("火力", "fossil"), ("水力", "hydro"), ("地熱", "geothermal"),
    ("バイオマス", "biomass"), ("太陽光実績", "solar_output"), ("太陽光抑制量", "solar_throttling"),
    ("風力実績", "wind_output"), ("風力抑制量", "wind_throttling"), ("揚水", "pumped_storage"),
    ("連系線", "interconnectors")]]
BLANKHEAD = [("原子力", "nuclear"), ("火力", "fossil"), ("水力", "hydro"), ("地熱", "geothermal"),
             ("バイオマス", "biomass"), ("太陽光発電実績", "solar_output"), ("太陽光出力制御量", "solar_throttling"),
             ("風力発電実績", "wind_output"), ("風力出力制御量", "wind_throttling"), ("揚水", "pumped_storage"),
             ("連系線", "interconnectors"), ("合計", "total_supply")]


def dayfill(util, path, lines):
    idx = header_index(lines[2], DAYFILL)
    out, last_date = [], None
    for cells in lines[3:]:
        vals = {c: cell(cells, i) for c, i in idx.items()}
        if vals["date"]:
            last_date = vals["date"]
        else:
            vals["date"] = last_date
        if any(v is None or v == "" for v in vals.values()):
            continue
        t = re.sub("時$", ":00", vals["time"])
        out.append(row(util, path, stamp(ymd(vals["date"]), t), {c: num(vals[c]) for c in OUT}))
    return out


def combined(util, path, lines, names, skip, sep, drop_blank):
    idx = header_index(lines[skip], names)
    out = []
    for cells in lines[skip + 1:]:
        if drop_blank and all(c == "" for c in cells):
            continue
        dtext = cell(cells, idx["datetime"]) or ""
        parts = dtext.strip().split(" ")
        when = stamp(ymd(parts[0], sep), parts[1] if len(parts) > 1 else None)
        out.append(row(util, path, when, {c: num(cell(cells, idx[c])) for c in READ}))
    return out


def wide(util, path, lines):
    out = []
    for cells in lines[2:]:
        ts = cell(cells, 0)
        if not ts:
            continue
        parts = ts.strip().split(" ")
        vals = {c: num(cell(cells, i + 1)) for i, c in enumerate(READ)}
        for c in ("solar_throttling", "wind_throttling"):
            if vals[c] is not None:
                vals[c] = float(math.trunc(vals[c]))
        out.append(row(util, path, stamp(ymd(parts[0]), parts[1] if len(parts) > 1 else None), vals))
    return out


def yearless(util, path, lines):
    cols = ["date", "time", "demand", None, "fossil", "hydro", "biomass", "solar_output", "solar_throttling",
            "wind_output", "wind_throttling", "total_supply"]
    year = re.search(r"(.{4})\.csv$", path).group(1)
    out = []
    for cells in lines[7:]:
        vals = {c: cell(cells, i) for i, c in enumerate(cols) if c}
        if sum(1 for v in vals.values() if v) < 7:
            continue
        d = vals["date"]
        m = re.fullmatch(r"(\d{1,2})月(\d{1,2})日", d or "")
        day = None
        if "日" in (d or ""):
            if m:
                try:
                    day = dt.date(int(year), int(m.group(1)), int(m.group(2)))
                except ValueError:
                    day = None
        else:
            day = ymd(d)
        nums = {c: num(vals.get(c)) for c in OUT if c in vals}
        nums.update(nuclear=0.0, geothermal=0.0, pumped_storage=0.0, interconnectors=0.0)
        out.append(row(util, path, stamp(day, vals["time"]), nums))
    return out


def sparse(util, path, lines):
    skip = 7 if path.endswith("10_12.csv") else 6
    cols = ["date", "time"] + READ
    out = []
    for cells in lines[skip:]:
        vals = {c: cell(cells, i) for i, c in enumerate(cols)}
        if sum(1 for v in vals.values() if v) < 8:
            continue
        nums = {c: (0.0 if (vals[c] or "") == "" else num(vals[c])) for c in READ}
        out.append(row(util, path, stamp(ymd(vals["date"]), vals["time"]), nums))
    return out


def blankhead(util, path, lines):
    idx = header_index(lines[2], BLANKHEAD)
    idx.update(date=0, time=1, demand=2)
    out = []
    for cells in lines[3:]:
        vals = {c: num(cell(cells, idx[c])) for c in OUT}
        out.append(row(util, path, stamp(ymd(cell(cells, 0)), cell(cells, 1)), vals))
    return out


NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"


def sheet_rows(content: bytes):
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = ["".join(t.text or "" for t in si.iter(NS + "t"))
                  for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(NS + "si")]
    sheet = ET.fromstring(z.read("xl/worksheets/sheet1.xml"))
    rows = []
    for r in sheet.iter(NS + "row"):
        vals = {}
        for c in r.iter(NS + "c"):
            col = re.match(r"[A-Z]+", c.get("r")).group(0)
            ci = 0
            for ch in col:
                ci = ci * 26 + ord(ch) - 64
            if c.get("t") == "inlineStr":
                v = "".join(t.text or "" for t in c.iter(NS + "t"))
            else:
                ve = c.find(NS + "v")
                v = (ve.text or "") if ve is not None else ""
                if c.get("t") == "s":
                    v = shared[int(v)]
            vals[ci - 1] = v
        last = max([i for i, v in vals.items() if v != ""], default=-1)
        rows.append((int(r.get("r")), [vals.get(i, "") for i in range(last + 1)]))
    return rows


def workbook(util, path, content):
    rows = sheet_rows(content)
    last = max(r for r, _ in rows)
    cols = ["date", "time"] + READ + ["total_supply"]
    out = []
    for r, cells in rows:
        if r <= 9 or r == last:
            continue
        vals = {c: cell(cells, i) for i, c in enumerate(cols)}
        if sum(1 for v in vals.values() if v) < 8:
            continue
        if vals["geothermal"] == "－":
            vals["geothermal"] = "0"
        serial = num(vals["date"])
        day = dt.date(1899, 12, 30) + dt.timedelta(days=int(serial)) if serial is not None else None
        out.append(row(util, path, stamp(day, vals["time"]), {c: num(vals[c]) for c in OUT}))
    return out


def load(root: str, layout: str):
    files, areas = tables(root)
    out_rows, failed = [], set()
    by_area = {}
    for fid, util, path, fetched, content in current(files):
        if areas.get(util) != layout:
            continue
        if layout == "workbook_da":
            try:
                by_area.setdefault(util, []).extend(workbook(util, path, content))
            except Exception:
                pass
            continue
        try:
            lines = lines_of(content)
        except UnicodeDecodeError:
            continue
        if layout == "twocol_ascii":
            rows, _ = twocol(util, path, lines, ASCII, 2)
        elif layout == "twocol_strict":
            rows, bad = twocol(util, path, lines, STRICT, 4, strict=True)
            if bad:
                failed.add(util)
        elif layout == "dayfill_total":
            rows = dayfill(util, path, lines)
        elif layout == "onecol_zoned":
            rows = combined(util, path, lines, ZONED, 1, "/", True)
        elif layout == "onecol_reordered":
            rows = combined(util, path, lines, REORDERED, 0, "-", False)
        elif layout == "positional_wide":
            rows = wide(util, path, lines)
        elif layout == "yearless":
            rows = yearless(util, path, lines)
        elif layout == "positional_sparse":
            rows = sparse(util, path, lines)
        elif layout == "blankhead_da":
            rows = blankhead(util, path, lines)
        else:
            raise ValueError(layout)
        by_area.setdefault(util, []).extend(rows)
    for util, rows in by_area.items():
        if util not in failed:
            out_rows.extend(rows)
    return out_rows
