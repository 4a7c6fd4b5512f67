from gavel.cli import main

main()
