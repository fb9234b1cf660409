"""Plain-Python versions of the SQL-job rules, written straight from their
descriptions, used to check the Spark jobs on small tables."""

import re
import unicodedata

LAYER_RANK = {"base": 1, "profile": 2, "job": 3, "args": 4, "call": 5}
WS = " \t\r\n\f"


def merge(rows):
    """rows: dicts of run_id, layer, position, name, value -> {run: {name: value}}."""
    best = {}
    for r in rows:
        k = (r["run_id"], r["name"])
        rank = (LAYER_RANK[r["layer"]], r["position"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r["value"])
    runs = {}
    for (run, name), (_, value) in best.items():
        runs.setdefault(run, {})[name] = value
    return runs


def render(text, params):
    out, i = [], 0
    while i < len(text):
        if text.startswith("$${", i):
            out.append("${"); i += 3; continue
        if text.startswith("${", i):
            j = text.find("}", i + 2)
            if j == -1:
                out.append(text[i:]); break
            name = text[i + 2:j]
            n, default = (name.split(":-", 1) + [None])[:2] if ":-" in name else (name, None)
            if params.get(n) is not None:
                out.append(params[n])
            elif default is not None:
                out.append(default)
            else:
                out.append(text[i:j + 1])
            i = j + 1
            continue
        out.append(text[i]); i += 1
    return "".join(out)


def placeholders(text):
    """(name, has_default, token) for each unescaped placeholder."""
    found, i = [], 0
    while i < len(text):
        if text.startswith("$${", i):
            i += 3; continue
        if text.startswith("${", i):
            j = text.find("}", i + 2)
            if j == -1:
                break
            name = text[i + 2:j]
            found.append((name.split(":-", 1)[0], ":-" in name, text[i:j + 1]))
            i = j + 1
            continue
        i += 1
    return found


def expand(params):
    """-> {name: (value, cyclic)} for one run."""
    done = {}

    def resolve(name, stack):
        if name in done:
            return done[name]
        if name in stack:
            raise RecursionError
        value = params[name]
        if value is None:
            done[name] = (None, False)
            return done[name]
        deps = [n for n, _, _ in placeholders(value) if params.get(n) is not None]
        resolved = {}
        for d in deps:
            v, cyc = resolve(d, stack | {name})
            if cyc:
                raise RecursionError
            resolved[d] = v
        done[name] = (render(value, resolved), False)
        return done[name]

    out = {}
    for name in params:
        try:
            out[name] = resolve(name, frozenset())
        except RecursionError:
            out[name] = (None, True)
    return out


def strip_comments(text):
    t, out, i = text + "\n", [], 0
    while i < len(t):
        if t.startswith("--", i):
            j = t.find("\n", i)
            i = len(t) if j == -1 else j + 1
            continue
        out.append(t[i]); i += 1
    lines = [ln for ln in "".join(out).split("\n") if ln.strip(WS) != ""]
    return "\n".join(lines).strip(WS)


def split_quoted(text, d=";"):
    pieces, cur, quote, i = [], [], None, 0
    while i < len(text):
        c = text[i]
        if quote:
            cur.append(c)
            if c == "\\" and i + 1 < len(text):
                cur.append(text[i + 1]); i += 2; continue
            if c == quote:
                quote = None
        elif c in "'\"":
            quote = c; cur.append(c)
        elif c == d:
            pieces.append("".join(cur)); cur = []
        else:
            cur.append(c)
        i += 1
    pieces.append("".join(cur))
    return [p for p in pieces if p != ""]


def java_trim(s):
    return s.strip(" \t\n\x0b\f\r")


def statements(runs, scripts):
    """-> rows (run_id, file_pos, path, stmt_pos, statement) and missing paths."""
    rows, missing = [], []
    for run, params in runs.items():
        expanded = expand(params)
        if any(c for _, c in expanded.values()):
            continue
        values = {k: v for k, (v, _) in expanded.items()}
        listed = values.get("sql.file.paths")
        if listed is None:
            continue
        paths = [p for p in (java_trim(x) for x in listed.split(",")) if p != ""]
        for pos, path in enumerate(paths, 1):
            if path not in scripts:
                missing.append((run, pos, path)); continue
            text = render(strip_comments(scripts[path]), values)
            kept = [s for s in (java_trim(p) for p in split_quoted(text)) if s != ""]
            for k, s in enumerate(kept, 1):
                rows.append((run, pos, path, k, s))
    return rows, missing


def normalize(s):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", s).lower()).strip(" ")
