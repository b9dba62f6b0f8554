"""Job orchestration: the model build, its daily refresh and the end-to-end pipeline cycle."""
