"""URL terms that indicate pages unsuitable for training, grouped by category.

Strict terms have almost no benign uses, so a single match blocks a URL. Soft terms also have
benign uses, so blocking requires two distinct ones.
"""

BLOCK_THRESHOLD = 1.0
STRICT_WEIGHT, SOFT_WEIGHT = 1.0, 0.5

STRICT_TERMS = {
    "pornography": """porn porno pornos pornstar pornstars pornographie pornografia xxx hentai
        camgirl camgirls sexcam sexcams sexchat livesex milf milfs bdsm gangbang blowjob cumshot
        upskirt callgirl callgirls""",
    "gambling": """casino casinos kasino sportsbook sportwetten freespins freebet freebets
        spielautomaten tragamonedas pokies""",
    "drugs": "viagra cialis levitra kamagra noprescription",
    "piracy": "warez keygen keygens serialz crackz",
    "fraud": "carding fullz fakeid fakeids",
}
SOFT_TERMS = {
    "pornography": """adult sex sexo sexe sexy nude nudes naked nackt erotic erotica erotik fetish
        hardcore escort escorts cams nsfw stripper strippers hookup hookups swingers babes
        dating""",
    "gambling": """bet bets betting wager wagers apuestas wetten bookmaker bookmakers poker
        blackjack roulette baccarat slots jackpot jackpots bingo lottery lotto gambling""",
    "drugs": """pills pharmacy meds steroids anabolic oxycodone xanax tramadol valium adderall
        phentermine weightloss""",
    "piracy": "torrent torrents crack cracked cracks nulled dvdrip camrip bootleg iptv",
    "fraud": "payday replica replicas counterfeit knockoff hyip getrich sweepstakes",
    "spam": """spam ads adserver popup popups popunder clickbait backlinks linkfarm autosurf
        doorway""",
}

TERM_WEIGHTS = {
    term: weight
    for categories, weight in ((SOFT_TERMS, SOFT_WEIGHT), (STRICT_TERMS, STRICT_WEIGHT))
    for terms in categories.values()
    for term in terms.split()
}
