"""Questionnaire definition used by the built-in jobs.

Operators and models take columns and options as arguments; only the jobs use these values.
"""

# The assistants a response can describe, in the order of target and probability vectors.
CLASSES = ("ChatGPT", "Claude", "Gemini")

# The task options that the baseline encodes as features, in the order they are reported.
TARGET_OPTIONS = (
    "Math computations",
    "Writing or debugging code",
    "Data processing or analysis",
    "Explaining complex concepts simply",
)

# The remaining task options on the form.
OTHER_OPTIONS = (
    'Making "flash card" quizzes',
    "Planning trips, meals or budgets",
    "Shortening long readings",
    "Translating short notes",
)

# Columns whose export header is the full question text. All other headers match the column name.
QUESTION_HEADERS = {
    "academic_use": "How likely are you to use this model for academic tasks?",
    "best_tasks": (
        "Which types of tasks do you feel this model handles best? (Select all that apply.)"
    ),
    "subopt_freq": (
        "Based on your experience, how often has this model given you a response that felt suboptimal?"
    ),
    "subopt_tasks": (
        "For which types of tasks do you feel this model tends to give suboptimal responses? (Select all that apply.)"
    ),
}

ALL_OPTIONS = (*TARGET_OPTIONS, *OTHER_OPTIONS)
BASELINE_RATINGS = ("academic_use", "subopt_freq")
ALL_RATINGS = (*BASELINE_RATINGS, "check_freq")
SELECTIONS = ("best_tasks", "subopt_tasks")
FREE_TEXTS = ("usage_text", "problem_text")

SCORING_COLUMNS = (*BASELINE_RATINGS, *SELECTIONS)
TRAINING_COLUMNS = (*SCORING_COLUMNS, "label")

# The midpoint of the 1-to-5 rating scale.
NEUTRAL_RATING = 3
