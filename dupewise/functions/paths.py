"""Column expressions over path text.

All of them stay inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive extensions recognised by name alone (lower case, no dot).
ARCHIVE_EXTS = ["zip", "rar", "7z", "tar", "tgz"]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_trailing_sep(col, sep: str = "/") -> Column:
    """Remove every trailing separator, so '/mnt/cloud_b/' and '/mnt/cloud_b' agree."""
    return F.regexp_replace(_c(col), _regex_quote(sep) + "+$", "")


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def folder_path(root, parent, sep: str = "/") -> Column:
    """Absolute folder of a file: the root without trailing separator, then sep + parent unless parent is '.'.

    NULL in either part gives NULL (``concat`` propagates NULL, unlike ``concat_ws``).
    """
    parent = _c(parent)
    return F.concat(strip_trailing_sep(root, sep),
                    F.when(parent == F.lit("."), F.lit("")).otherwise(F.concat(F.lit(sep), parent)))


def name_ext(name) -> Column:
    """Lower-cased text after the last '.' of a name, when a character precedes and one follows; else NULL."""
    ext = F.regexp_extract(_c(name), r"(?s)^.+\.([^.]+)\z", 1)
    return F.when(ext == F.lit(""), F.lit(None).cast("string")).otherwise(F.lower(ext))


def last_segment(path, sep: str = "/") -> Column:
    """Text after the last separator (the whole text when there is none)."""
    return F.substring_index(_c(path), sep, -1)


def member_ext(member_path, sep: str = "/") -> Column:
    """Extension of an archive member: ``name_ext`` of its last path segment."""
    return name_ext(last_segment(member_path, sep))


def is_archive_ext(ext) -> Column:
    """1 when the extension is exactly one of the archive extensions, else 0 (NULL gives 0)."""
    return F.coalesce(_c(ext).isin(ARCHIVE_EXTS), F.lit(False)).cast("int")


def ascii_lower(col) -> Column:
    """Lower-case ASCII letters only; every other character is kept as is."""
    return F.translate(_c(col), _UPPER, _LOWER)


def starts_with_ascii_ci(col, prefix: str) -> Column:
    """``col`` starts with ``prefix``, ASCII letters compared without case, all else literally ('_', '%')."""
    folded = prefix.translate(str.maketrans(_UPPER, _LOWER))
    return F.startswith(ascii_lower(col), F.lit(folded))


def count_char(col, ch: str) -> Column:
    """Number of occurrences of one character."""
    c = _c(col)
    return (F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))).cast("int")


def split_relative(full_path, root, sep: str = "/"):
    """(parent_path, name) of a path below a root: parent '.' at the top.

    Returns NULL parts when ``full_path`` does not start with root + sep.
    """
    full = _c(full_path)
    prefix = F.concat(_c(root), F.lit(sep))
    under = F.startswith(full, prefix)
    rel = full.substr(F.length(prefix) + 1, F.lit(1 << 30))
    name = last_segment(rel, sep)
    parent_len = F.length(rel) - F.length(name) - F.lit(len(sep))
    parent = F.when(F.instr(rel, sep) == 0, F.lit(".")).otherwise(rel.substr(F.lit(1), parent_len))
    return (F.when(under, parent), F.when(under, name))
