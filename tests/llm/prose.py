"""Made-up words for test documents."""

import random


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("bcdfglmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4)))
                    for _ in range(n))
