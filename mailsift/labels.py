"""Email classification labels."""

# This order breaks score ties and matches the order of a model's logits.
LABELS = (
    "acceptance",
    "rejection",
    "interview",
    "action_required",
    "in_process",
    "unrelated",
)

# Emails with no signal are treated as routine application acknowledgments.
DEFAULT_LABEL = "in_process"
