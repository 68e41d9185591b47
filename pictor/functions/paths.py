"""Column expressions for manifest paths, class codes and scanned file URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_path(path: Column) -> Column:
    """Trims surrounding white space, turns backslashes into '/', removes one leading './'.

    Case is kept: image file systems are case-sensitive, so 'a.jpeg' names no 'a.JPEG'.
    """
    trimmed = F.regexp_replace(path, r"^\s+|\s+$", "")
    slashed = F.translate(trimmed, "\\", "/")
    return F.regexp_replace(slashed, r"^\./", "")


def normalise_class(code: Column) -> Column:
    """Class codes compare trimmed and lower-cased."""
    return F.lower(F.regexp_replace(code, r"^\s+|\s+$", ""))


def first_folder(path: Column) -> Column:
    """The part of a relative path before its first '/', or null without a folder."""
    return F.when(F.instr(path, "/") > 0, F.substring_index(path, "/", 1))


def uri_root(file_uri: Column, root_uri: str) -> Column:
    """For ``<root_uri>/<root>/<rest>``, the ``<root>`` folder; null outside ``root_uri``."""
    prefix = root_uri.rstrip("/") + "/"
    rest = F.when(file_uri.startswith(prefix), F.substring(file_uri, len(prefix) + 1, 1 << 30))
    return first_folder(rest)


def uri_relative(file_uri: Column, root_uri: str) -> Column:
    """For ``<root_uri>/<root>/<rest>``, ``<rest>`` with characters as stored."""
    prefix = root_uri.rstrip("/") + "/"
    rest = F.when(file_uri.startswith(prefix), F.substring(file_uri, len(prefix) + 1, 1 << 30))
    return F.when(F.instr(rest, "/") > 0, rest.substr(F.instr(rest, "/") + 1, F.lit(1 << 30)))


def file_uri(root_uri: str, root: Column | str, relative: Column) -> Column:
    """Builds ``<root_uri>/<root>/<relative>``, the inverse of the two functions above."""
    root_col = F.lit(root) if isinstance(root, str) else root
    return F.concat(F.lit(root_uri.rstrip("/") + "/"), root_col, F.lit("/"), relative)
