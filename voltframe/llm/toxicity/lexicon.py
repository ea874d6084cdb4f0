"""Token classes for the words and punctuation that the grammar consumes."""

from __future__ import annotations

from collections.abc import Iterable

TOKEN_KINDS = range(11)
(
    WORD,
    INSULT,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    CLAUSE_END,
    SENTENCE_END,
    LINE_END,
) = TOKEN_KINDS
ABUSIVE_KINDS = (INSULT, VIOLENCE)
BOUNDARY_KINDS = (QUOTE, CLAUSE_END, SENTENCE_END, LINE_END)

# This pattern behaves the same in Java and in Python's regex module.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:['’]t(?!\p{L}))?"
TOKEN_PATTERN = rf'{WORD_PATTERN}|[.!?,;:"“”„«»\n]'

# Exact-match tokens by class: English, then German, French and Spanish.
SEED_TOKENS = {
    INSULT: """
        asshole bastard bitch clown cretin dimwit disgusting dumbass idiot idiots imbecile jerk loser losers moron
        morons pathetic scum scumbag stupid trash worthless
        abschaum arschloch dummkopf idioten trottel vollidiot
        abruti connard crétin imbécile salaud
        estúpida estúpido gilipollas idiota imbécil pendejo""",
    VIOLENCE: """
        beat choke hurt kill murder punch shoot stab strangle
        erschießen töten umbringen
        frapper tuer égorger
        golpear matar matarte""",
    INTENT: "going gonna ll shall should wanna will  werde werden  allons vais  vamos voy",
    TARGET: "you your yourself yourselves  dich dir euch  toi tu vous  tú usted ustedes vosotros",
    NEGATION: "cannot neither never no nobody nor not  kein keine nicht nie niemals  aucun jamais pas  jamás nunca",
    REPORT: """
        according alleged called claimed claims quoted reported said says shouted told wrote
        nannte sagt sagte schrieb
        disait dit traité écrit
        dice dijo escribió llamó""",
    QUOTE: '" “ ” „ « »',
    CLAUSE_END: ", ; : but however  aber sondern  mais  pero sino",
    SENTENCE_END: ". ! ?",
}

_MAX_CACHED_TOKENS = 250_000


class TokenClassifier(dict):
    """Maps any token to its class, case-insensitively, and caches recent results.

    A word that isn't a seed token is classified as an insult if it starts with one of the stems. A stem with a trailing
    space matches only the whole word.
    """

    def __init__(self, insult_stems: Iterable[str]) -> None:
        super().__init__()
        self._stems = tuple(insult_stems)
        self._seeds = {
            token: kind
            for kind, tokens in SEED_TOKENS.items()
            for token in tokens.split()
        }
        self._seeds["\n"] = LINE_END

    def abusive_beginnings(self) -> list[str]:
        """Return lowercase prefixes such that every abusive token starts with one of them."""
        return [
            *(token for token, kind in self._seeds.items() if kind in ABUSIVE_KINDS),
            *map(str.rstrip, self._stems),
        ]

    def __missing__(self, token: str) -> int:
        if len(self) >= _MAX_CACHED_TOKENS:
            self.clear()
        self[token] = kind = self._classify(token.lower())
        return kind

    def _classify(self, token: str) -> int:
        if token in self._seeds:
            return self._seeds[token]
        if token.endswith(("n't", "n’t")):
            return NEGATION
        return INSULT if f"{token} ".startswith(self._stems) else WORD
