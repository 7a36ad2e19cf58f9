from shelfmatch.cli import main
from shelfmatch.llm import jobs

main(modules=[jobs])
