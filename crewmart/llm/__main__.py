from crewmart.cli import main
from crewmart.llm import jobs

main(jobs)
