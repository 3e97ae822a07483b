"""Table readers and decoders for uploaded questionnaire exports."""
