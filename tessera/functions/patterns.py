"""Regular expressions (Java syntax) used by the tick and text operators."""

# A well-formed tick line: 8-digit date, three 2-digit time fields, a fraction,
# a price of two or more characters starting 1-9, and units.  ``\z`` anchors
# at the very end, so a trailing line break never passes.
TICK_LINE = r"^[0-9]{8}(:[0-9]{2}){3}\.[0-9]+,[1-9][0-9.]+,[0-9.]+\z"

# A plain decimal number: optional sign, digits with at most one point.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Tick timestamp field yyyyMMdd:HH:mm:ss.fraction.
TICK_TS = r"^[0-9]{8}:[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+\z"

# Unicode white space as Python's str.isspace sees it: ASCII white space,
# the separator categories, NEL and the four information separators.
WHITE = r"\s\p{Z}\x{85}\x{1c}-\x{1f}"

# A word character: any Unicode letter, Unicode number or underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"

# Social markers: '@' or '#' followed by the longest run of word characters.
MENTION = r"@[\p{L}\p{N}_]+"
HASHTAG = r"#[\p{L}\p{N}_]+"

# The 32 ASCII punctuation marks.
ASCII_PUNCT = r"\p{Punct}"

# Money amounts: optional '$', digits, optional '.', then one or two digits.
MONEY = r"\$?\p{Nd}+\.?\p{Nd}{1,2}"

# One-pass cleaning of lower-cased post text: handles, any character outside
# ASCII letters/digits/space/tab, and links.
CLEAN = r"@[a-z0-9]+|[^0-9a-z \t]|[\p{L}\p{N}_]+://[^\s\p{Z}]+"

# Word tokens of corpus text: runs of characters that are not white space,
# not in the ASCII range '!'..'_' and not '{', '|' or '}'.  Digits therefore
# split words, while backtick, tilde and non-ASCII characters stay inside.
TOKEN = r"[^" + WHITE + r"\x{21}-\x{5F}\x{7B}-\x{7D}]+"

# Case-blind company patterns counted in post text (feature name, pattern).
COMPANY_PATTERNS = [
    ("tf_ms", "microsoft|msft"),
    ("tf_ibm", "ibm"),
    ("tf_sbx", "starbucks|sbux"),
    ("tf_nv", "nvidia|nvda"),
    ("tf_yh", "yahoo|yhoo"),
]

# Company terms searched in cleaned post text, with their ticker symbols.
COMPANY_TERMS = [
    ("ibm", "IBM"),
    ("microsoft", "MSFT"),
    ("starbucks", "SBUX"),
    ("nvidia", "NVDA"),
    ("yahoo", "YHOO"),
]

# Names and tickers of the tracked companies, kept when cleaning tokens.
TRACKED_NAMES = ["microsoft", "msft", "ibm", "starbucks", "sbux",
                 "nvidia", "nvda", "yahoo", "yhoo"]
