"""Entry point for running the corpus jobs with ``python -m featureloom.llm`` or ``spark-submit``."""

from featureloom.llm.cli import main

if __name__ == "__main__":
    main()
