"""Synthetic labelled findings for training the secret scanner until a team has labelled its own.

All values come from a seeded generator: fake credentials in the public formats of common services,
and benign strings that often cause false positives. The surrounding text and the long benign words
are sampled from the corpus dictionary.
"""

import base64
import string
import uuid
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tieout.llm.corpus import nested_literal

# Words commonly used in code and config identifiers.
CODE_WORDS = tuple(
    """abstract account buffer builder cache client config connection context controller create
    data database default environ error event factory field file format handler header index item
    length list loader manager message model name number object options parser password path
    provider query reader request response result secret server service session settings source
    state stream string table token update user utils value window writer""".split()
)

_HEX = "0123456789abcdef"
_ALNUM = string.ascii_letters + string.digits
_UPPER_ALNUM = string.ascii_uppercase + string.digits
_URL_SAFE = _ALNUM + "_-"
# Token formats recognisable without context: prefix, alphabet and length of the random part.
_TOKEN_FORMATS = (
    ("AKIA", _UPPER_ALNUM, 16),
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ASIA", string.ascii_uppercase + "234567", 16),
    ("AIza", _URL_SAFE, 35),
    ("ghp_", _ALNUM, 36),
    ("glpat-", _URL_SAFE, 20),
    ("hf_", string.ascii_letters, 34),
    ("npm_", _ALNUM, 36),
    ("sk-", _ALNUM, 48),
    ("sk_live_", _ALNUM, 24),
    ("xoxb-", _ALNUM + "-", 48),
)
_SECRET_NAMES = (
    "access_token api_key apiKey auth_token aws_secret_access_key client_secret DB_PASSWORD"
    " passwd password private_key pwd secret SECRET_KEY token"
).split()
_DIGEST_NAMES = (
    "checksum commit digest etag hash id md5 request_id revision sha1 sha256".split()
)
_KEYWORDS = (
    "auto basic bool bytes false int nil no none null off on str true yes".split()
)
# Pairs of (separator between name and value, closing delimiter).
_ASSIGNMENT_DELIMITERS = (
    *(("=", ""), (" = ", ""), (": ", "")),
    *(('="', '"'), (' = "', '"'), (": '", "'"), ('": "', '"')),
)
_NEUTRAL_PATHS = ("", "crawl/page.html", "forum/thread", "notes.txt", "src/app/main.py")
_SECRET_PATHS = (
    ".env",
    "config/settings.yml",
    "deploy/values.yaml",
    ".aws/credentials",
)
_BENIGN_PATHS = (
    "CHANGELOG.md",
    "README.md",
    "docs/guide.md",
    "poetry.lock",
    "tests/test_api.py",
)


def generate_starter_findings(
    spark: SparkSession,
    dictionary: Sequence[str],
    n_findings: int = 6_000,
    seed: int = 0,
) -> DataFrame:
    """Generate findings (path, before, value, after, is_secret), about 40% of them secrets."""
    generator = _FindingGenerator(Random(seed), dictionary or CODE_WORDS)
    columns = (
        "path: string, before: string, value: string, after: string, is_secret: boolean"
    )
    findings = nested_literal(
        [generator.finding() for _ in range(n_findings)], f"array<struct<{columns}>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(findings))


class _FindingGenerator:
    """Random finding generator. Each per-category method returns (prefix, value, suffix)."""

    def __init__(self, rng: Random, dictionary: Sequence[str]):
        self._random, self._dictionary = rng, dictionary
        self._one_of = rng.choice
        self._between = rng.randint

    def finding(self) -> dict:
        is_secret = self._random.random() < 0.4
        if is_secret:
            weights = {
                self._token: 5,
                self._assigned_secret: 5,
                self._embedded_secret: 2,
            }
            weights[self._short_secret] = 2
        else:
            weights = {
                self._long_word: 5,
                self._identifier: 3,
                self._digest: 3,
                self._stand_in: 2,
            }
            weights[self._short_setting] = 2
        (generate,) = self._random.choices(list(weights), list(weights.values()))
        prefix, value, suffix = generate()
        likely_paths = _SECRET_PATHS if is_secret else _BENIGN_PATHS
        paths = 3 * _NEUTRAL_PATHS + _SECRET_PATHS + _BENIGN_PATHS + likely_paths
        before, after = (" ".join(self._words(self._between(0, 5))) for _ in range(2))
        return {
            "path": self._one_of(paths),
            "before": f"{before} {prefix}",
            "value": value,
            "after": f"{suffix} {after}",
            "is_secret": is_secret,
        }

    def _token(self) -> tuple[str, str, str]:
        prefix, alphabet, length = self._one_of(_TOKEN_FORMATS)
        value = prefix + self._drawn(alphabet, length)
        return (
            self._assigned(_SECRET_NAMES, value)
            if self._chance(0.2)
            else ("", value, "")
        )

    def _assigned_secret(self) -> tuple[str, str, str]:
        alphabet = self._one_of(
            (_HEX, _HEX, _ALNUM, _ALNUM + "+/", _ALNUM + "!#%&*?@^")
        )
        value = self._drawn(
            alphabet, self._one_of((self._between(8, 24), self._between(24, 64)))
        )
        if self._chance(0.1):
            value = f"{self._words(1)[0].title()}{self._between(100, 9999)}{self._one_of('!#?@')}"
        return self._assigned(_SECRET_NAMES, value)

    def _short_secret(self) -> tuple[str, str, str]:
        """Generate a few letters plus a number, or a random mixed-case string with digits."""
        number = str(self._between(0, 10 ** self._between(1, 3) - 1))
        word = self._one_of((str.lower, str.title))(
            self._words(1)[0][: 7 - len(number)]
        )
        alphabets = [string.ascii_lowercase, string.ascii_uppercase, string.digits]
        alphabets += [_ALNUM + "!#%&*?@^"] * self._between(1, 4)
        random_chars = "".join(
            map(self._one_of, self._random.sample(alphabets, len(alphabets)))
        )
        return self._assigned(
            _SECRET_NAMES, self._one_of((word + number, random_chars))
        )

    def _embedded_secret(self) -> tuple[str, str, str]:
        sizes = self._between(20, 40), self._between(30, 120), 43
        jwt = "eyJ" + ".".join(self._drawn(_URL_SAFE, size) for size in sizes)
        body = base64.encodebytes(
            self._random.randbytes(self._between(48, 300))
        ).decode()
        label = f"{self._one_of(('', 'RSA ', 'EC ', 'OPENSSH '))}PRIVATE KEY"
        user, host = self._words(2)
        return self._one_of(
            (
                (self._one_of(("", "Authorization: Bearer ")), jwt, ""),
                (
                    "Bearer ",
                    self._drawn(self._one_of((_HEX, _ALNUM)), self._between(20, 64)),
                    "",
                ),
                (
                    f"postgres://{user}:",
                    self._drawn(_ALNUM, self._between(8, 24)),
                    f"@{host}",
                ),
                ("", f"-----BEGIN {label}-----\n{body}-----END {label}-----", ""),
            )
        )

    def _long_word(self) -> tuple[str, str, str]:
        """Concatenate words or word endings into a long out-of-vocabulary word."""
        size = self._one_of((2, 3, 4, 12))
        value = "".join(word[-size:] for word in self._words(16))[
            : self._between(16, 30)
        ]
        value = self._one_of((str.lower, str.lower, str.title, str.upper))(value)
        if self._chance(0.15):
            return (
                f"{self._words(1)[0]}: ",
                value[: self._between(8, 16)] + self._one_of(" .!"),
                "",
            )
        return "", value, ""

    def _identifier(self) -> tuple[str, str, str]:
        words = (
            self._random.choices(CODE_WORDS, k=4)
            if self._chance(0.6)
            else self._words(4)
        )
        words = words[: self._between(2, 4)] + [
            str(self._between(1, 2048))
        ] * self._chance(0.3)
        value = self._one_of("_-/.").join(words)
        value = self._one_of(
            (value, value, value.upper(), "".join(map(str.title, words)))
        )
        if self._chance(0.4):
            return self._assigned(self._one_of((CODE_WORDS, self._dictionary)), value)
        return "", value, ""

    def _digest(self) -> tuple[str, str, str]:
        digest = self._drawn(_HEX, self._one_of((16, 32, 40, 64)))
        number = self._drawn(string.digits, self._between(10, 22))
        unique_id = str(uuid.UUID(bytes=self._random.randbytes(16), version=4))
        timestamp = "20{:02}-{:02}-{:02}T{:02}:{:02}".format(
            *(self._between(1, 12) for _ in range(5))
        )
        value = self._one_of((digest, digest, number, unique_id, timestamp))
        if self._chance(0.5):
            return self._assigned(_DIGEST_NAMES, value)
        return self._one_of(("", f"{self._one_of(_DIGEST_NAMES)} ")), value, ""

    def _stand_in(self) -> tuple[str, str, str]:
        name = self._one_of(_SECRET_NAMES)
        code_word = self._one_of(CODE_WORDS)
        value = self._one_of(
            (
                f"your_{name}_here",
                f"<{name}-{code_word}>",
                f"${{{name.upper()}}}",
                f"example-{name}",
                f"{code_word}.{name}",
                f"get_{code_word}_{name}",
                f"changeme{self._one_of(('', '123'))}",
                self._one_of("x*X0") * self._between(8, 40),
            )
        )
        return self._assigned(_SECRET_NAMES, value)

    def _short_setting(self) -> tuple[str, str, str]:
        """Assign a benign keyword, word, number or placeholder to a secret-like name."""
        word = self._one_of(self._one_of((CODE_WORDS, self._dictionary)))[:6]
        value = self._one_of(
            (
                self._one_of((str.lower, str.title, str.upper))(
                    self._one_of(_KEYWORDS)
                ),
                word + self._one_of(("", "", ".")),
                str(self._between(0, 10 ** self._between(1, 4))),
                self._one_of(
                    ("...", "{}", "{", "%s", "$1", "$KEY", "<key>", "***", "xxx", "-")
                ),
            )
        )
        return self._assigned(_SECRET_NAMES, value)

    def _assigned(self, names: Sequence[str], value: str) -> tuple[str, str, str]:
        separator, closing = self._one_of(_ASSIGNMENT_DELIMITERS)
        return self._one_of(names) + separator, value, closing

    def _words(self, count: int) -> list[str]:
        return self._random.choices(self._dictionary, k=count)

    def _drawn(self, alphabet: str, length: int) -> str:
        return "".join(self._random.choices(alphabet, k=length))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
