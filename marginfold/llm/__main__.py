from marginfold.cli import main
from marginfold.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
