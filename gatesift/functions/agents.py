"""User-agent classification. A rule matches if the user agent contains any of its substrings; the first match wins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Mapping[str, Sequence[str]]

UNKNOWN = "Unknown"

# Label -> lowercase substrings to match, in order of precedence.
NAMED_BOTS = {
    "ClaudeBot": ("claudebot", "claude-searchbot"),
    "Googlebot": ("googlebot",),
    "Bingbot": ("bingbot",),
    "AhrefsBot": ("ahrefsbot",),
    "SemrushBot": ("semrushbot",),
    "DotBot": ("dotbot",),
    "MJ12Bot": ("mj12bot",),
    "YandexBot": ("yandexbot",),
    "Baiduspider": ("baiduspider",),
    "FacebookBot": ("facebookexternalhit",),
    "TwitterBot": ("twitterbot",),
}
BROWSER_RULES = NAMED_BOTS | {
    "Other Bot": ("bot", "crawler", "spider"),
    "Vivaldi": ("vivaldi",),
    "UC Browser": ("ucbrowser",),
    "Samsung Internet": ("samsungbrowser",),
    "Brave": ("brave",),
    "Yandex": ("yabrowser",),
    "Opera": ("opr/", "opera"),
    "Edge": ("edg/", "edge/"),
    "Firefox": ("firefox",),
    "Chrome": ("chrome",),
    "Safari": ("safari",),
}
OS_RULES = {
    "Android": ("android",),
    "iOS": ("iphone", "ipad"),
    "macOS": ("mac os x", "macintosh"),
    "Windows": ("windows",),
    "ChromeOS": ("cros",),
    "Linux": ("linux",),
    "FreeBSD": ("freebsd",),
}
DEVICE_RULES = {
    "Bot": ("bot", "crawler", "spider"),
    "Smart TV": ("smart-tv", "smarttv", "hbbtv", "roku", "apple tv", "netcast"),
    "Tablet": ("ipad",),
    "Mobile": ("mobile", "iphone", "android"),
}


def classify_user_agent(
    user_agent_lower: Column, rules: Rules, otherwise: str = UNKNOWN
) -> Column:
    """Classify a lowercase user agent using ``rules``. Null, empty or space-only values are always ``Unknown``."""
    label_expr = F.when(
        user_agent_lower.isNull() | (F.trim(user_agent_lower) == ""), UNKNOWN
    )
    for label, substrings in rules.items():
        for substring in substrings:
            label_expr = label_expr.when(user_agent_lower.contains(substring), label)
    return label_expr.otherwise(otherwise)
