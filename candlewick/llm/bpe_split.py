"""BPE pre-tokenization, with character classes pinned to Unicode 16.0.

This is the version tiktoken uses. The `regex` package tracks new Unicode releases, so without
pinning, an upgrade could change a corpus's token ids.
"""

import re

import regex

# The letters and numbers that were assigned after Unicode 16.0.
_NEWER_UNICODE_LETTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2"
    r"\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DF1\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2-\U00016FF3\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2"
    r"\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
_NEWER_UNICODE_NUMBERS = (
    r"\U00011DE0-\U00011DE9\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016FF4-\U00016FF6"
)
# The leading range is a prefilter that rejects most characters without checking the full list.
_NEWER_UNICODE_PATTERN = re.compile(
    rf"[\u0500-\U0010FFFF](?<=[{_NEWER_UNICODE_LETTERS}{_NEWER_UNICODE_NUMBERS}])"
)
_NONCHARACTER = "\uffff"


def split_words(pattern: regex.Pattern, text: str) -> list[str]:
    """Return all matches of `pattern`, treating characters added after Unicode 16.0 as unassigned.

    The pattern must not contain capturing groups.
    """
    masked = text if text.isascii() else _NEWER_UNICODE_PATTERN.sub(_NONCHARACTER, text)
    if masked == text:
        return pattern.findall(text, concurrent=False)
    return [text[slice(*match.span())] for match in pattern.finditer(masked)]
