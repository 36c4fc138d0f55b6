"""Linear models of the questionnaire total."""
