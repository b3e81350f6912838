from shelfpick.cli import main

main()
