"""A plain-Python statement of the listing rules, used to check the Spark parse row by row."""

from __future__ import annotations


def _int_or_zero(text):
    if text is None:
        return 0
    t = text
    sign = t[:1] in "+-" and len(t) > 1
    body = t[1:] if sign else t
    if body.isdigit() and body.isascii():
        return int(t)
    return 0


def member_ext(path):
    name = path.rsplit("/", 1)[-1]
    dot = name.rfind(".")
    if dot >= 1 and dot < len(name) - 1:
        return name[dot + 1:].lower()
    return None


def parse(listing: str):
    lines = [ln.strip() for ln in listing.replace("\r\n", "\n").split("\n")]
    if "----------" not in lines:
        return []
    body = lines[lines.index("----------") + 1:]
    blocks, cur = [], []
    for ln in body:
        if ln == "":
            if cur:
                blocks.append(cur)
            cur = []
        else:
            cur.append(ln)
    if cur:
        blocks.append(cur)
    members = []
    for block in blocks:
        kv = {}
        for ln in block:
            if "=" in ln:
                k, v = ln.split("=", 1)
                kv[k.strip()] = v.strip()
        if "Path" not in kv:
            continue
        attrs = kv.get("Attributes")
        is_dir = int((attrs is not None and attrs.startswith("D")) or kv.get("Folder") == "+")
        members.append({
            "member_path": kv["Path"], "member_ext": member_ext(kv["Path"]),
            "member_size": _int_or_zero(kv.get("Size")), "packed": _int_or_zero(kv.get("Packed Size")),
            "is_dir": is_dir, "is_encrypted": int(kv.get("Encrypted") == "+"), "method": kv.get("Method", ""),
        })
    return members


def parse_rows(rows):
    """rows: iterable of (archive_path, listing); identical rows count once."""
    out = []
    for archive_path, listing in sorted(set(rows)):
        for i, m in enumerate(parse(listing), start=1):
            out.append((archive_path, i, m["member_path"], m["member_ext"], m["member_size"], m["is_dir"],
                        m["is_encrypted"], m["method"]))
    return out
