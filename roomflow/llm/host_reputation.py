"""URL filtering by rules and by host reputation.

Explicit rules decide first.  For all other pages the host decides, by how many
of its labelled pages turned out bad.  Most hosts have few labels, so a host's
share is shrunk towards what is known without it: the other hosts of its registered
domain, the other domains of its suffix, and all pages.

How far each of them can be trusted is learned from the labels: from how much the
hosts of a domain, the domains of a suffix and the suffixes really vary.  A beta distribution with the mean and the spread that follow is the host's
prior.  A host is blocked only if even the lower bound of its share is too high.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.llm.shared import stored
from roomflow.llm.text import ascii_lower

ALLOW, BLOCK = "allow", "block"
MAX_BAD_SHARE, BOUND_DEVIATIONS = 0.5, 1.645
# A prior counts for at least so many pages, however much hosts differ.
LEAST_WEIGHT = 0.1
# Second-level names that act as part of the suffix below two-letter endings.
SHARED_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path: after the first ``://``, up to ``/``, ``?`` or ``#``, and
    from there up to ``?`` or ``#``.  Both are empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url.cast("string"), pattern, i), F.lit("")) for i in (1, 2))
    return ascii_lower(host), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both null if none fits.

    ``rules`` are ``(verdict, "host/path")``.  A rule covers its host and all
    subdomains where the path starts with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        at = rule.index("/")
        fits = ((host == rule[:at]) | F.endswith(host, F.lit("." + rule[:at]))) & F.startswith(path, F.lit(rule[at:]))
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def registered_domain(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host, by rule: the last label,
    or the last two below endings such as ``co.uk``.  User names and ports are left
    out.  An IP address is a domain of its own, without a suffix."""
    host = F.regexp_replace(host, r"^.*@|:[0-9]*$", "")
    address = host.rlike(r"^[0-9]+(\.[0-9]+){3}$|^\[")
    labels = F.split(host, r"\.")
    two = (F.size(labels) > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.get(labels, F.size(labels) - 2).isin(*SHARED_SECOND_LEVELS)
    suffix_labels = F.when(two, 2).otherwise(1)

    def last(count: Column) -> Column:
        return F.array_join(F.slice(labels, F.greatest(F.size(labels) - count + 1, F.lit(1)), count), ".")

    return F.when(address, host).otherwise(last(suffix_labels + 1)), F.when(address, "").otherwise(last(suffix_labels))


def variance_inside(groups: DataFrame) -> float:
    """How much the members of one group vary in their share of bad pages.

    ``groups`` have sums over their members' pages (``n``, bad ``k``) and over the
    squares of these (``n_within``, ``k_within``).  Within a group, two pages of one
    member are more often both bad than two of different members; the difference is
    the variance.  Groups count by how well they tell both chances.
    """
    same, other = F.col("n_within") - F.col("n"), F.col("n") * F.col("n") - F.col("n_within")
    difference = (F.col("k_within") - F.col("k")) / same - (F.col("k") * F.col("k") - F.col("k_within")) / other
    weight = same * other / (same + other)
    found = groups.where((same > 0) & (other > 0)).agg(F.sum(weight * difference) / F.sum(weight)).first()[0]
    return max(found or 0.0, 0.0)


def _widened(weight: Column, likeness: float) -> Column:
    """A member's prior from that of its group.  Members vary, so it counts for
    fewer pages; ``likeness`` is their variance as a part of the largest possible."""
    return F.greatest(1 / (1 / (weight + 1) + likeness) - 1, F.lit(LEAST_WEIGHT))


def _updated(mean: Column, weight: Column, k: Column, n: Column, squares: Column, likeness: float) -> tuple[Column, Column]:
    """Mean and weight of a group's prior after ``n`` pages, ``k`` of them bad.
    Pages of one member are alike and together count for fewer; ``squares`` sums
    the squares of the members' pages."""
    pages = F.when(n > 0, n / (1 + likeness * squares / F.greatest(n, F.lit(1)))).otherwise(0.0)
    bad = F.when(n > 0, pages * k / F.greatest(n, F.lit(1))).otherwise(0.0)
    return (mean * weight + bad) / (weight + pages), weight + pages


def lower_bound(a: Column, b: Column) -> Column:
    """What a beta variable exceeds with a probability of 95%: its mean less some
    standard deviations, more of them the longer its lower tail."""
    total = a + b
    deviation = F.sqrt(a * b / (total * total * (total + 1)))
    skew = 2 * (b - a) * F.sqrt(total + 1) / ((total + 2) * F.sqrt(a * b))
    away = BOUND_DEVIATIONS - (BOUND_DEVIATIONS ** 2 - 1) * skew / 6
    return F.greatest(F.least(a / total - F.greatest(away, F.lit(0.0)) * deviation, F.lit(1.0)), F.lit(0.0))


def host_reputations(pages: DataFrame) -> DataFrame:
    """``host``, ``bad_share`` and ``lower_bound`` from ``pages (host, bad)``.

    ``bad`` is true, false or, for pages without a label, null.  Hosts without
    labels get what their domain, suffix or all pages suggest.  A host's share is
    above ``lower_bound`` with a probability of 95%.
    """
    # As doubles: products of squared counts leave the range of a long at some 50,000 labelled pages.
    hosts = pages.groupBy("host").agg(F.count("bad").cast("double").alias("n"), F.count_if("bad").cast("double").alias("k"))
    domain, suffix = registered_domain(F.col("host"))
    hosts = stored(hosts.withColumns({"domain": domain, "suffix": suffix}), "host-outcomes")

    def together(groups: DataFrame, *keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"), F.sum(F.col("n") * F.col("n")).alias("n_within"),
                                         F.sum(F.col("k") * F.col("k")).alias("k_within"))

    domains = stored(together(hosts, "domain", "suffix"), "domain-outcomes")
    suffixes = stored(together(domains, "suffix"), "suffix-outcomes")
    every = together(suffixes)
    total = every.first()
    share = ((total["k"] or 0) + 0.5) / ((total["n"] or 0) + 1)
    of_hosts, of_domains, of_suffixes = (variance_inside(groups) for groups in (domains, suffixes, every))

    def above(groups: DataFrame, key: str) -> DataFrame:
        return groups.select(key, *[F.col(c).alias(f"{key}_{c}") for c in ("n", "k", "n_within")])

    known = hosts.join(above(domains, "domain"), "domain").join(above(suffixes, "suffix"), "suffix")
    n, k = F.col("n"), F.col("k")
    most = share * (1 - share)
    of_hosts, of_domains, of_suffixes = (min(v / most, 0.999) for v in (of_hosts, of_domains, of_suffixes))
    mean, weight = F.lit(share), _widened((total["n"] or 0) - F.col("suffix_n") + 1, of_suffixes)
    mean, weight = _updated(mean, weight, F.col("suffix_k") - F.col("domain_k"), F.col("suffix_n") - F.col("domain_n"),
                            F.col("suffix_n_within") - F.col("domain_n") * F.col("domain_n"), of_domains + of_hosts)
    known = known.withColumns({"mean": mean, "weight": _widened(weight, of_domains)})
    mean, weight = _updated(F.col("mean"), F.col("weight"), F.col("domain_k") - k, F.col("domain_n") - n,
                            F.col("domain_n_within") - n * n, of_hosts)
    known = known.withColumns({"mean": mean, "weight": _widened(weight, of_hosts)})
    a, b = k + F.col("weight") * F.col("mean"), n - k + F.col("weight") * (1 - F.col("mean"))
    return known.select("host", a.alias("a"), b.alias("b")).select(
        "host", (F.col("a") / (F.col("a") + F.col("b"))).alias("bad_share"), lower_bound(F.col("a"), F.col("b")).alias("lower_bound"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_share`` for rows ``(page_id,
    url, bad)``.

    Every row is answered, repeated rows too.  Null urls and urls without
    ``://`` share the empty host.  Other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "bad")
    rule, decision = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("lower_bound") > max_bad_share, BLOCK).otherwise(ALLOW)
    return (parts.join(host_reputations(parts), "host")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(decision, by_host).alias("verdict"), "bad_share"))
