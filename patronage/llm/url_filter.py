"""URL allowlist and blocklist filtering, without joining the pages to the lists.

Each URL is expanded into lookup keys: its host and parent domains, combined with its path
prefixes. The keys of the whole corpus form the universe of a Bloom filter cascade, which then
gives an exact membership test for each page's keys.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    least,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from patronage.llm.bloom import KEYS_PER_CASCADE, with_matched_keys
from patronage.llm.execution import text_column, with_struct_fields

ALLOW, BLOCK = "allow", "block"
# Bounds the number of distinct path lengths collected to the driver.
MAX_RULE_PATH_LENGTH = 2048


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame | None = None,
    error_rate: float = 0.01,
    cascade_keys: int = KEYS_PER_CASCADE,
) -> DataFrame:
    """Classify each row by ``url``, adding ``host``, ``path``, matched ``rule`` and ``verdict``.

    ``rules`` has a ``verdict`` (allow or block), a ``host`` and a ``path`` that is empty or starts
    with a slash. A rule matches by path prefix on its host and all subdomains. The longest rule
    takes precedence; ties are broken by the longer host, then block over allow.

    A page with no matching rule is blocked if it belongs to one of the ``blocked_domains``, a
    single-column DataFrame, ignoring any user info, port or trailing dot. The longest matching
    domain is returned as ``blocked_domain``. Other pages are allowed, including those whose URL is
    null or lacks ``://``, which get an empty host and path. Rules and domains containing nulls are
    ignored.

    The lists can be any size; every ``cascade_keys`` entries require one pass over the pages.
    """
    rules = rules.select(
        "verdict", _ascii_lower(col("host")).alias("host"), "path"
    ).dropna()
    path_lengths = _path_lengths(rules)
    listed = rules.select(_rule_key(col("verdict"), col("host"), col("path")))
    if blocked_domains is not None:
        domain = _ascii_lower(col("domain"))
        listed = listed.union(
            blocked_domains.toDF("domain").select(_domain_key(domain))
        )
    # Domains with more labels than this cannot match, so no keys are generated for them.
    max_labels = (
        listed.toDF("key").agg(F.max(_count_host_labels(col("key")))).first()[0] or 1
    )

    parsed = with_struct_fields(pages, _parse_host_and_path(text_column("url")))
    keys = _keys(col("host"), col("path"), max_labels, path_lengths)
    path_prefix = left("path", lit(max(path_lengths, default=0))).alias("path")
    universe = parsed.select("host", path_prefix).distinct().select(explode(keys))
    annotated, matches = with_matched_keys(
        parsed, keys, listed, universe, error_rate, cascade_keys
    )
    return with_struct_fields(
        annotated, transform(array(matches), _resolve_verdict)[0]
    ).drop(matches)


def _parse_host_and_path(url: Column) -> Column:
    host, path = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return struct(_ascii_lower(host).alias("host"), path.alias("path"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _path_lengths(rules: DataFrame) -> list[int]:
    length = F.length("path")
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & ~col("host").contains("/")
        & (col("path").startswith("/") | (length == 0))
        & (length <= MAX_RULE_PATH_LENGTH)
    )
    lengths, invalid_rule = rules.agg(
        collect_set(when(is_valid, length)), F.max(when(~is_valid, struct("*")))
    ).first()
    if invalid_rule:
        raise ValueError(f"not a valid rule: {invalid_rule}")
    return sorted(lengths)


def _rule_key(verdict: Column, host: Column, path: Column) -> Column:
    return concat(verdict, lit(" "), host, path)


def _domain_key(domain: Column) -> Column:
    return concat(lit("domain "), domain)


def _count_host_labels(host: Column) -> Column:
    return F.length(host) - F.length(replace(host, lit("."))) + 1


def _domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host and its parent domains, limited to ``max_labels`` labels."""
    return transform(
        sequence(lit(1), least(_count_host_labels(host), lit(max_labels))),
        lambda count: call_function("substring_index", host, lit("."), -count),
    )


def _keys(
    host: Column, path: Column, max_labels: int, path_lengths: list[int]
) -> Column:
    prefixes = [left(path, lit(length)) for length in path_lengths]

    def build_rule_keys(domain: Column) -> Column:
        verdicts = map(lit, (ALLOW, BLOCK))
        keys = (
            _rule_key(verdict, domain, prefix)
            for verdict in verdicts
            for prefix in prefixes
        )
        return array(*keys).cast("array<string>")

    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    rule_keys = flatten(transform(_domain_suffixes(host, max_labels), build_rule_keys))
    return concat(
        rule_keys, transform(_domain_suffixes(hostname, max_labels), _domain_key)
    )


def _resolve_verdict(listed: Column) -> Column:
    def parse_key(key: Column) -> Column:
        kind = substring_index(key, " ", 1)
        name = substr(key, F.length(kind) + 2)
        host_length = F.length(substring_index(name, "/", 1))
        return struct(
            F.length(name), host_length, kind.alias("kind"), name.alias("name")
        )

    entries = transform(listed, parse_key)
    rule = array_max(F.filter(entries, lambda entry: entry["kind"] != "domain"))
    domain = array_max(F.filter(entries, lambda entry: entry["kind"] == "domain"))[
        "name"
    ]
    domain_verdict = when(domain.isNull(), ALLOW).otherwise(BLOCK)
    return struct(
        rule["name"].alias("rule"),
        coalesce(rule["kind"], domain_verdict).alias("verdict"),
        domain.alias("blocked_domain"),
    )
