from gapwise.cli import main

main()
