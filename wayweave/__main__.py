from wayweave.cli import main

main()
