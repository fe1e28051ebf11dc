from learntrail.cli import main
from learntrail.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
