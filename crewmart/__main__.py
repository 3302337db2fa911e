from crewmart.cli import main

main()
