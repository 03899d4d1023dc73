from marketbars.cli import main

main()
