from gridmarket.cli import main

main()
