"""Entry point of ``python -m yardbook.llm``."""

from yardbook.llm.cli import main

if __name__ == "__main__":
    main()
