"""Entry point for python -m mailsift and spark-submit."""

from mailsift.cli import main

if __name__ == "__main__":
    main()
