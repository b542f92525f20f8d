"""English word lists, stop word removal and stemming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brandreel.functions.text import lower_case, words

# Function words and fillers that carry no topic information.
STOP_WORDS = """
    a about after again all also am an and any are as at be because been before being but by can
    could did do does doing down each everyone for from get got had has have he her here him his
    honestly how i if in into is it its just last later like me more most my next no nor not now of
    off ok okay on once only or other our out over really s she should so some such t than that the
    their them then there these they this those through to today too twice under until up us very
    was we well were what when where which while who why will with would wow yeah yes you your
""".split()

# Negations and particles that can reverse the meaning of a name.
POLARITY_WORDS = "anti down free less no non not off out over under up without".split()

# Seed keywords for each content category. Additional keywords are learned from the transcripts.
CATEGORY_SEEDS = {
    "automotive": "car cars dashcam engine hatchback sedan tires tyres wipers",
    "beauty": "cleanser lipstick makeup mascara moisturizer serum skincare",
    "drinks": "beer cocktail coffee juice lager smoothie soda tea wine",
    "fashion": "dress handbag jacket jeans outfit scarf sneakers",
    "finance": "bank budget invest loan mortgage pension savings",
    "fitness": "dumbbell kettlebell protein treadmill workout yoga",
    "food": "baking granola noodles recipe sauce skillet snack",
    "gaming": "arcade console controller gameplay headset joystick",
    "home": "curtains furniture lamp mattress sofa vacuum",
    "outdoors": "camping compass headlamp hiking kayak tent",
    "tech": "charger earbuds laptop phone router software tablet",
    "travel": "airport duffel flight hostel hotel passport suitcase",
}


def word_array(word_list: list[str]) -> Column:
    """Return a constant array column of the given words."""
    return F.split(F.lit(" ".join(word_list)), " ")


def extract_stems(text: Column | str) -> Column:
    """Return the distinct word stems in order, dropping stop words except `POLARITY_WORDS`."""
    stop_words = [word for word in STOP_WORDS if word not in POLARITY_WORDS]
    content_words = F.array_except(words(lower_case(text)), word_array(stop_words))
    return F.array_distinct(F.transform(content_words, _stem_word))


def _stem_word(word: Column) -> Column:
    stem = F.regexp_replace(word, r"(?<=\p{L}{3})(ings?|ies|ed|es|(?<!s)s|e|y)$", "")
    return F.regexp_replace(stem, r"(\p{L})\1$", "$1")
