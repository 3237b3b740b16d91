"""Synthetic labeled findings to bootstrap a model for a corpus with no reviewed findings yet.

Every credential here is drawn from a seeded random generator; none is or was ever valid.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from itertools import islice
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.secret_candidates import (
    CREDENTIAL_WORDS,
    EXAMPLE_PATH_WORDS,
    EXAMPLE_WORDS,
    IDENTIFIER_WORDS,
    SETTINGS_PATH_WORDS,
    find_candidates,
)

FINDING_SCHEMA = "kind string, value string, before string, after string, path string, is_secret boolean"

# Common words in source code identifiers.
_CODE_WORDS = (
    """account admin buffer client connection context create current data database
    default element environ factory file from handler index item list local manager message name
    number object options provider read request response result server service session static store
    string system type update user value view with write""".split()
)
BASELINE_WORDS = (
    frozenset(_CODE_WORDS) | CREDENTIAL_WORDS | IDENTIFIER_WORDS | EXAMPLE_WORDS
)

_CREDENTIAL_NAMES = (
    """password passwd passphrase db_password db_pass password_prod secret client_secret
    secret_key_base token auth_token token_staging api_key apiKey""".split()
)
_HEX = string.digits + "abcdef"
_CAPITALS = string.ascii_uppercase + string.digits
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_PASSWORD_ALPHABETS = (
    string.ascii_letters,
    string.ascii_lowercase + string.digits,
    _ALPHANUMERIC,
)


def generate_synthetic_findings(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate a balanced sample of secrets and false positives with schema `FINDING_SCHEMA`."""
    return spark.createDataFrame(
        list(islice(_ExampleGenerator(seed).findings(), count)), FINDING_SCHEMA
    )


class _ExampleGenerator(Random):
    def findings(self) -> Iterator[tuple]:
        while True:
            is_secret = self.random() < 0.5
            snippet = self._secret() if is_secret else self._look_alike()
            line = f"{self._any_word()} {self._words(' ')} {snippet} {self._any_word()}"
            for candidate in find_candidates(line):
                path = self._path(is_secret)
                yield candidate.kind, candidate.value, candidate.before, candidate.after, path, is_secret

    def _secret(self) -> str:
        key_lines = "\n".join(
            self._draw(_BASE64, 64) for _ in range(self.randint(1, 6))
        )
        weak_password = self.choice(_CODE_WORDS).title() + self._draw(
            string.digits + "!#$", 3, 6
        )
        prefix = self.choice(["ghp_", "gho_", "sk_live_", "xoxb-", "AIza"])
        return self.choice(
            [
                *(self._assigned(self._random_value()) for _ in range(4)),
                self._assigned(self._draw(_ALPHANUMERIC + "!#$%&*", 8, 20)),
                *(
                    self._assigned(self._draw(alphabet, 10, 28))
                    for alphabet in _PASSWORD_ALPHABETS
                ),
                self._assigned(weak_password),
                self._assigned(
                    self._draw(_ALPHANUMERIC + "  ,;", 10, 24), quotes=['"', "'"]
                ),
                self._assigned(
                    f"{self._words(' ')} {self._random_value()}", quotes=['"']
                ),
                f"Authorization: {self.choice(['Basic', 'Bearer'])} {self._random_value()}",
                f"{self._address()}?{self.choice(['key', 'access_token'])}={self._random_value()}",
                f"https://hooks.chat.example/{self._draw(_CAPITALS, 3, 12)}/{self._random_value()}",
                f"{self._address()}/webhooks/{self._random_value()}",
                f"{self.choice(sorted(CREDENTIAL_WORDS))} {self._random_value()}",
                f"{self._any_word()} AKIA{self._draw(_CAPITALS, 16)}",
                f"{self._any_word()} ASIA{self._draw(string.ascii_uppercase + '234567', 16)}",
                f"{self._any_word()} {prefix}{self._draw(_ALPHANUMERIC, 24, 40)}",
                f"sk-{self._draw(_ALPHANUMERIC, 32, 48)}",
                "eyJ" + ".".join(self._draw(_ALPHANUMERIC, 20, 60) for _ in range(3)),
                self._in_url(self._draw(_ALPHANUMERIC, 8, 24)),
                f"-----BEGIN PRIVATE KEY-----\n{key_lines}\n-----END PRIVATE KEY-----",
            ]
        )

    def _look_alike(self) -> str:
        example = self.choice(sorted(EXAMPLE_WORDS))
        placeholder = self.choice("_-").join(
            [example, self.choice(_CREDENTIAL_NAMES), self._words("_")]
        )
        masked_value = self.choice("xX*0.") * self.randint(8, 40)
        env_var = "${" + self._words("_").upper() + "}"
        identifier = self.choice(sorted(IDENTIFIER_WORDS)) + self.choice(" :=")
        class_name = self._words(" ", fewest=4).title().replace(" ", "")
        return self.choice(
            [
                self._assigned(
                    self.choice([placeholder, placeholder.upper(), f"<{placeholder}>"])
                ),
                self._assigned(
                    self.choice([masked_value, "12345678", "abcdefgh", example + "123"])
                ),
                self._assigned(
                    self.choice([self.choice(_CODE_WORDS), example, env_var])
                ),
                self._assigned(self._words(".") + self.choice(["", "()"]), quotes=[""]),
                self._assigned(self._sentence(), quotes=['"', "'"]),
                self._about_a_credential(),
                self._address() + self.choice(["/", "?v=", "#"]) + self._random_value(),
                self._address() + "/" + self._draw(_ALPHANUMERIC + "_-", 11, 44),
                f"data:{self._words('/')};base64,{self._draw(_BASE64, 40, 600)}",
                identifier + self._random_value(),
                self._draw(_HEX, self.choice([32, 40, 64])),
                str(uuid.UUID(int=self.getrandbits(128))),
                class_name + self._draw(string.digits, 0, 2),
                self._words(self.choice("/_-"), fewest=4)
                + self._draw(string.digits, 0, 4),
                self.choice(
                    [f"AKIA{self._draw(_CAPITALS, 9)}EXAMPLE", f"ghp_{'x' * 36}"]
                ),
                self._in_url(self.choice([example, "password", masked_value])),
            ]
        )

    def _about_a_credential(self) -> str:
        values = {
            "count": self._draw(string.digits, 6, 10),
            "file": f"/{self._words('/', fewest=2)}",
            "name": self._words("-", fewest=2),
            "url": self._address(),
        }
        suffix = self.choice(list(values))
        return (
            f"{self.choice(['password', 'secret', 'token'])}_{suffix}={values[suffix]}"
        )

    def _sentence(self) -> str:
        """Generate a short sentence of words made of random letters."""
        words = [
            self._draw(string.ascii_lowercase, 2, 9) for _ in range(self.randint(2, 6))
        ]
        return self.choice([str.lower, str.capitalize])(" ".join(words)) + self.choice(
            ["", "."]
        )

    def _address(self) -> str:
        return f"https://{self.choice(_CODE_WORDS)}.example/{self._words('/')}"

    def _random_value(self) -> str:
        alphabet = self.choice([_HEX, _HEX.upper(), _CAPITALS, _ALPHANUMERIC, _BASE64])
        return self._draw(alphabet, self.choice([16, 20, 24, 32, 40, 48, 64]))

    def _assigned(self, value: str, quotes: list[str] | None = None) -> str:
        name = self.choice(_CREDENTIAL_NAMES)
        quote = self.choice(quotes or ['"', "'", ""])
        operator = self.choice([" = ", "=", ": "])
        return f"{self.choice([name, name.upper()])}{operator}{quote}{value}{quote}"

    def _in_url(self, password: str) -> str:
        return f"postgres://{self.choice(_CODE_WORDS)}:{password}@db.example.com"

    def _path(self, is_secret: bool) -> str:
        """Generate a file path. Most are uninformative, and some contradict the label."""
        keyword_sets = [SETTINGS_PATH_WORDS, EXAMPLE_PATH_WORDS][
            :: 1 if is_secret else -1
        ]
        (words,) = self.choices([*keyword_sets, _CODE_WORDS], weights=[3, 1, 6])
        return f"{self.choice(sorted(words))}/{self._words('_')}"

    def _any_word(self) -> str:
        """Sample a noise word, which may happen to be a context keyword."""
        return self.choice(sorted(BASELINE_WORDS))

    def _words(self, separator: str, fewest: int = 1) -> str:
        return separator.join(
            self.choices(_CODE_WORDS, k=self.randint(fewest, fewest + 2))
        )

    def _draw(self, alphabet: str, fewest: int, max_length: int | None = None) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(fewest, max_length or fewest))
        )
