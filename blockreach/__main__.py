from blockreach.cli import main

main()
