"""Column expressions for URLs: origin, path, scheme fixes and resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitelens.functions.rules import ASSET_EXTENSIONS, ASSET_SEGMENT

_SCHEME_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*"


def origin(url: Column) -> Column:
    """Scheme, ``://`` and host (with port) of an absolute URL."""
    return F.regexp_extract(url, "(" + _SCHEME_HOST + ")", 1)


def scheme(url: Column) -> Column:
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)


def without_origin(url: Column) -> Column:
    """The URL with scheme and host removed (path, query and fragment stay)."""
    return F.regexp_replace(url, _SCHEME_HOST, "")


def path(url: Column) -> Column:
    """Path only: no scheme, host, query or fragment."""
    return F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)


def fix_scheme_relative(link: Column, base: Column) -> Column:
    """``//host/x`` gets the base's scheme."""
    return F.when(link.startswith("//"), F.concat(scheme(base), F.lit(":"), link)).otherwise(link)


def is_root_relative(link: Column) -> Column:
    return link.startswith("/") & ~link.startswith("//")


def resolve(link: Column, base: Column) -> Column:
    """Root-relative links become origin + link; others stay as they are."""
    return F.when(is_root_relative(link), F.concat(origin(base), link)).otherwise(link)


def is_asset(link: Column) -> Column:
    """True for stylesheets, scripts, images, data files, icons and fonts."""
    p = path(link)
    last = F.regexp_extract(p, r"([^/]*)$", 1)
    ext = F.lower(F.regexp_extract(last, r"\.([^.]*)$", 1))
    in_fonts = F.array_contains(F.split(p, "/"), ASSET_SEGMENT)
    return ext.isin(*ASSET_EXTENSIONS) | in_fonts


def decoded_lower_path(link: Column) -> Column:
    """Link without scheme and host, percent-decoded as UTF-8, lower-cased."""
    rest = without_origin(link)
    protected = F.replace(rest, F.lit("+"), F.lit("%2B"))
    return F.lower(F.coalesce(F.try_url_decode(protected), rest))
